-- uses: stg_listing_prices, fct_product_daily, fct_price_changes
select seller_id, count(*) as listing_days, count(*) filter (price = min_price) as cheapest_days,
       median(100 * (price - min_price) / min_price) as median_premium_pct,
       (select count(*) from fct_price_changes where seller_id = d.seller_id and change_amount < 0) as drops,
       (select count(*) from fct_price_changes where seller_id = d.seller_id and change_amount > 0) as rises
from stg_listing_prices d natural join fct_product_daily
group by seller_id
