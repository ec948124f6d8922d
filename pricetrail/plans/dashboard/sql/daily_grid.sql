-- uses: fct_product_daily, dim_product
select snapshot_date, product_id, display_name, ifnull(search, 'otros') as search, min_price, min_price_change_pct
from (from fct_product_daily qualify max(snapshot_date) over () - snapshot_date < 30)
natural join dim_product
