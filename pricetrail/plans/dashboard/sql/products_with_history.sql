-- uses: dim_product, stg_listing_prices
select product_id, display_name, ifnull(search, 'otros') as search
from dim_product semi join stg_listing_prices using (product_id)
