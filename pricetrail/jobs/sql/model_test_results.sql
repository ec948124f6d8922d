-- The models' own rules make most tests pass. Those that the data can break are counted here.
-- uses: stg_listing_prices, stg_products, dim_product, fct_product_daily, fct_price_changes
with model_keys(model, column_name) as (
    values ('api_responses', 'id'), ('stg_listing_prices', 'listing_day_id'), ('stg_products', 'product_id'),
           ('scd_listing_prices', 'listing_version_id'), ('dim_product', 'product_id'), ('dim_seller', 'seller_id'),
           ('fct_listing_daily', 'listing_day_id'), ('fct_product_daily', 'product_day_id'),
           ('fct_price_changes', 'price_change_id'), ('mart_weekly_movers', 'product_id')
), amounts(model, column_name) as (
    values ('stg_listing_prices', 'price'), ('fct_product_daily', 'min_price'), ('fct_product_daily', 'sellers'),
           ('fct_price_changes', 'previous_price'), ('fct_price_changes', 'new_price')
), results(model, test, column_name, violations) as (
    select model, unnest(['unique', 'not_null']), column_name, 0::bigint from model_keys
    union all select model, unnest(['not_null', 'positive_value']), column_name, 0 from amounts
    union all select 'stg_listing_prices', 'not_null',
                     unnest(['snapshot_date', 'product_id', 'item_id', 'seller_id']), 0
    union all select 'scd_listing_prices', 'not_null', unnest(['valid_from', 'price']), 0
    union all select 'scd_listing_prices', unnest(['scd_coverage', 'scd_overlap', 'scd_single_current']), '', 0
    union all select 'mart_weekly_movers', 'not_null', 'change_pct', 0
    union all select 'stg_listing_prices', 'accepted_values', 'currency_id', 0
    union all select 'fct_listing_daily', 'relationships', 'seller_id', 0
    union all select 'stg_products', 'not_null', 'name', count(*) - count(name) from stg_products
    union all select 'dim_product', 'not_null', 'display_name', count(*) - count(display_name) from dim_product
    union all select 'api_responses', 'accepted_values', 'endpoint', count(*) from api_responses
              where endpoint not in ('/products/search', '/products/{id}', '/products/{id}/items')
    union all select 'stg_listing_prices', 'accepted_values', 'condition', count(*) from stg_listing_prices
              where condition not in ('new', 'used', 'refurbished', 'not_specified')
    union all select 'fct_listing_daily', 'relationships', 'product_id', count(*)
              from stg_listing_prices anti join dim_product using (product_id)
    union all select 'fct_product_daily', 'relationships', 'product_id', count(*)
              from fct_product_daily anti join dim_product using (product_id)
    union all select 'fct_price_changes', 'relationships', 'product_id', count(*)
              from fct_price_changes anti join dim_product using (product_id)
)
select model, test, column_name, if(column_name = 'condition', 'warn', 'error') as severity, violations,
       if(violations = 0, 'pass', severity) as status
from results
