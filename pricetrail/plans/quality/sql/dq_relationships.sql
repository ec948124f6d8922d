-- uses: fct_listing_daily, fct_product_daily, fct_price_changes, stg_products
select model, product_id, count(*) as orphan_rows, min(day) as first_date, max(day) as last_date
from (
    select 'fct_listing_daily' as model, product_id, snapshot_date as day from fct_listing_daily
    union all
    select 'fct_product_daily', product_id, snapshot_date from fct_product_daily
    union all
    select 'fct_price_changes', product_id, change_date from fct_price_changes
) anti join stg_products using (product_id)
group by all
