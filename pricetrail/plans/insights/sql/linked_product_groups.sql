-- uses: stg_listing_prices
with recursive listings as materialized (
    select distinct product_id, item_id from stg_listing_prices
), reached as (
    select product_id, product_id as other from listings
    union
    select reached.product_id, there.product_id
    from reached join listings here on here.product_id = other join listings there using (item_id)
)
select product_id, min(other) as group_id, count(*) as group_size from reached group by product_id
