-- uses: listing_elements, stg_listing_prices
with timely_winners as (
    select arg_max(id, (fetched_at, id)) as id
    from api_responses
    where endpoint = '/products/{id}/items' and product_id is not null
      and loaded_at <= fetched_at + interval 24 hours
    group by snapshot_date, product_id
), sightings as (
    select product_id, item_id, snapshot_date, price, original_price, free_shipping, logistic_type, listing_type_id
    from listing_elements
    where is_valid and response_id in (from timely_winners)
    qualify element_no = min(element_no) over (partition by response_id, item_id)
), history as (
    -- A version covers just what its days do, each until its product's next day, so they needn't be merged.
    select product_id, item_id, price, snapshot_date as valid_from,
           min(snapshot_date) over (
               partition by product_id order by snapshot_date groups between 1 following and 1 following
           ) as valid_to
    from sightings
    union all
    select product_id, item_id, price, valid_from, valid_to from archived_versions
)
select listing_day_id, count(h.valid_from) as versions, min(h.price = d.price) as same_price
from stg_listing_prices d
left join history h
    on h.product_id = d.product_id and h.item_id = d.item_id
   and snapshot_date between valid_from and ifnull(valid_to - 1, date '9999-12-31')
group by listing_day_id
having versions <> 1 or same_price is false
