-- uses: listing_elements, stg_listing_prices, late_arrivals
with timely_winners as (
    select arg_max(id, (fetched_at, id)) as response_id
    from api_responses
    where endpoint = '/products/{id}/items' and product_id is not null
      and timezone('America/Argentina/Buenos_Aires', loaded_at)::date - snapshot_date <= 3
    group by snapshot_date, product_id
), first_table as (
    select concat_ws('|', snapshot_date, product_id, item_id) as listing_day_id, snapshot_date, product_id,
           item_id, seller_id, price, original_price, currency_id, condition, listing_type_id, free_shipping,
           logistic_type, official_store_id, seller_state, seller_city, warranty, tags, run_id, fetched_at
    from listing_elements semi join timely_winners using (response_id)
    where is_valid
    qualify element_no = min(element_no) over (partition by response_id, item_id)
)
select final_table.*,
       case when first_table.price is null then 'added' when needs_backfill then 'replaced' else 'kept' end as outcome,
       first_table.price as old_price
from stg_listing_prices final_table
left join late_arrivals using (snapshot_date, product_id)
left join first_table using (listing_day_id)
union all
select *, 'removed', price from first_table anti join stg_listing_prices using (listing_day_id)
