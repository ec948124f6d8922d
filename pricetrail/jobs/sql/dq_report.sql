-- uses: dq_listing_violations, stg_products, dq_relationships, dq_scd_coverage, dq_scd_overlap
-- uses: dq_scd_single_current
with findings(check_name, amount) as (
    select unnest(['item_id_not_null', 'seller_id_not_null', 'price_not_null', 'price_positive',
                   'currency_accepted', 'condition_accepted', 'listing_day_unique', 'fct_listing_daily_product',
                   'fct_product_daily_product', 'fct_price_changes_product']), 0
    union all select rule, 1 from dq_listing_violations
    union all select model || '_product', orphan_rows from dq_relationships
    union all select 'endpoint_accepted', count(*) from api_responses
              where endpoint not in ('/products/search', '/products/{id}', '/products/{id}/items')
    union all select 'product_name_not_null', count(*) - count(name) from stg_products
    union all select 'scd_coverage', count(*) from dq_scd_coverage
    union all select 'scd_overlap', count(*) from dq_scd_overlap
    union all select 'scd_single_current', count(*) from dq_scd_single_current
)
select check_name, if(check_name = 'condition_accepted', 'warn', 'error') as severity,
       sum(amount)::bigint as violations, if(violations = 0, 'pass', severity) as status
from findings
group by check_name
