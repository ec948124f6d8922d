-- uses: listing_elements
with ends as (
    select first(id order by fetched_at, id) as first_id, last(id order by fetched_at, id) as last_id
    from api_responses
    where endpoint = '/products/{id}/items' and product_id is not null
    group by snapshot_date, product_id
), listed as (
    select response_id, snapshot_date, product_id, item_id, arg_min(price, element_no) as price
    from listing_elements
    where is_valid
    group by all
)
select snapshot_date, product_id, item_id,
       if(early.price is null, 'appeared', if(late.price is null, 'vanished', 'repriced')) as outcome,
       early.price as first_price, late.price as last_price
from (from listed where response_id in (select first_id from ends)) early
full join (from listed where response_id in (select last_id from ends)) late using (snapshot_date, product_id, item_id)
where early.price is distinct from late.price
