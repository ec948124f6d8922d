-- uses: fct_listing_daily, fct_price_changes, dim_seller, mart_weekly_movers
select model, layer, row_count, products, amount::decimal(28, 2) as amount
from (
    select 'stg_listing_prices', 'silver', count(*), count(distinct product_id), sum(price) from stg_listing_prices
    union all
    select 'stg_products', 'silver', count(*), count(distinct product_id), null from stg_products
    union all
    select 'scd_listing_prices', 'silver', count(*), count(distinct product_id), sum(price) from scd_listing_prices
    union all
    select 'dim_product', 'gold', count(*), count(distinct product_id), null from dim_product
    union all
    select 'dim_seller', 'gold', count(*), null, null from dim_seller
    union all
    select 'fct_listing_daily', 'gold', count(*), count(distinct product_id), sum(price) from fct_listing_daily
    union all
    select 'fct_product_daily', 'gold', count(*), count(distinct product_id), sum(min_price) from fct_product_daily
    union all
    select 'fct_price_changes', 'gold', count(*), count(distinct product_id), sum(change_amount) from fct_price_changes
    union all
    select 'mart_weekly_movers', 'gold', count(*), count(distinct product_id), sum(change_amount)
    from mart_weekly_movers
) measured(model, layer, row_count, products, amount)
