-- uses: fct_listing_daily, dim_seller
select product_id, item_id, snapshot_date,
       row_number() over (partition by product_id order by price, item_id)::int as row_no,
       price, original_price, discount_pct, condition, free_shipping, is_full, is_official_store, seller_city,
       seller_state
from (from fct_listing_daily qualify snapshot_date = max(snapshot_date) over (partition by product_id))
natural join dim_seller
