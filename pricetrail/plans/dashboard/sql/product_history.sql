-- uses: fct_product_daily
select to_timestamp(epoch(snapshot_date)) as snapshot_at, product_id, sellers,
       min_price::double as min_price, median_price::double as median_price, max_price::double as max_price,
       price_gap_pct::double as price_gap_pct, min_price_change_pct::double as min_price_change_pct
from fct_product_daily
where product_id = (
    select product_id from api_responses group by product_id order by count(product_id) desc, product_id limit 1
)
