-- A version runs from a day that continues no earlier one to the first day that no later one continues.
-- uses: stg_listing_prices
with calendar as (
    select product_id, snapshot_date,
           lead(snapshot_date) over (partition by product_id order by snapshot_date) as next_day
    from stg_listing_prices
    group by product_id, snapshot_date
), sightings as (
    select *, json_array(price::text, original_price::text, free_shipping, logistic_type, listing_type_id) as terms
    from stg_listing_prices join calendar using (product_id, snapshot_date)
), openings as (
    select s.* from sightings s anti join sightings earlier
        on earlier.product_id = s.product_id and earlier.item_id = s.item_id
       and earlier.terms = s.terms and earlier.next_day = s.snapshot_date
), closings as (
    select s.* from sightings s anti join sightings later
        on later.product_id = s.product_id and later.item_id = s.item_id
       and later.terms = s.terms and later.snapshot_date = s.next_day
), spans as (
    select o.product_id, o.item_id, o.seller_id,
           rank() over (partition by o.product_id, o.item_id order by o.snapshot_date) as version_n,
           o.price, o.original_price, o.free_shipping, o.logistic_type, o.listing_type_id,
           o.snapshot_date as valid_from, c.next_day as valid_to, c.next_day is null as is_current,
           c.snapshot_date as last_seen_date
    from openings o asof join closings c
        on c.product_id = o.product_id and c.item_id = o.item_id and o.snapshot_date <= c.snapshot_date
)
select concat_ws('|', product_id, item_id, version_n) as listing_version_id, *,
       (select count(*) from calendar
        where calendar.product_id = spans.product_id
          and snapshot_date between valid_from and last_seen_date) as days_observed
from spans
