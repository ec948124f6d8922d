-- uses: stg_listing_prices
select seller_id,
       first(seller_state order by snapshot_date desc, fetched_at desc, product_id, item_id) as seller_state,
       first(seller_city order by snapshot_date desc, fetched_at desc, product_id, item_id) as seller_city,
       count(official_store_id) > 0 as is_official_store,
       count(distinct product_id) as products_offered,
       min(snapshot_date) as first_seen_date,
       max(snapshot_date) as last_seen_date
from stg_listing_prices
group by seller_id
