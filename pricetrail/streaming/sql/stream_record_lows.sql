-- uses: stg_listing_prices
with cheapest as (
    select product_id, snapshot_date, first(item_id order by price, item_id) as item_id, min(price) as min_price
    from stg_listing_prices
    group by all
)
select today.product_id, today.snapshot_date, today.item_id, today.min_price, min(past.min_price) as previous_low,
       first(past.snapshot_date order by past.min_price, past.snapshot_date) as previous_low_date
from cheapest today
join cheapest past on past.product_id = today.product_id and past.snapshot_date < today.snapshot_date
group by all
having today.min_price < previous_low
