-- uses: stg_listing_prices
select snapshot_date as as_of_date, count(*) over () as days_of_history,
       count(distinct product_id) as products, count(*) as listings, count(distinct seller_id) as sellers
from stg_listing_prices
group by snapshot_date
order by snapshot_date desc
limit 1
