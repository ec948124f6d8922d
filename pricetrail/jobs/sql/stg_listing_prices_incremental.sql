-- A date ends up as the last load that reached back to it saw it.
-- uses: listing_elements
with recursive loads as (
    select unnest(range(4)) as load_no, max(loaded_at) - to_hours(24 * (3 - load_no)) as load_time from api_responses
), winners as (
    select load_no, arg_max(id, (fetched_at, id)) as response_id
    from api_responses join loads on loaded_at <= load_time
    where endpoint = '/products/{id}/items' and product_id is not null
    group by load_no, snapshot_date, product_id
), seen as materialized (
    from winners join listing_elements using (response_id)
    where is_valid
    qualify element_no = min(element_no) over (partition by load_no, response_id, item_id)
), dates as materialized (
    select load_no, ifnull(list(distinct {'day': snapshot_date, 'load_no': load_no}) filter (is_valid), []) as dated
    from loads left join seen using (load_no)
    group by load_no
), updates as (
    select load_no, dated as stored from dates where load_no = 0
    union all
    select dates.load_no,
           [old for old in stored if old.day < cutoff] || [new for new in dated if (new.day < cutoff) is not true]
    from (select *, list_max(stored).day - 3 as cutoff from updates) previous
    join dates on dates.load_no = previous.load_no + 1
)
select concat_ws('|', snapshot_date, product_id, item_id) as listing_day_id, snapshot_date, product_id,
       item_id, seller_id, price, original_price, currency_id, condition, listing_type_id, free_shipping,
       logistic_type, official_store_id, seller_state, seller_city, warranty, tags, run_id, fetched_at
from seen
where {'day': snapshot_date, 'load_no': load_no} in (select unnest(stored) from updates where load_no = 3)
