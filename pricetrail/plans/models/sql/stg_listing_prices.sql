-- uses: listing_elements, winning_responses
select concat_ws('|', snapshot_date, product_id, item_id) as listing_day_id, snapshot_date, product_id,
       item_id, seller_id, price, original_price, currency_id, condition, listing_type_id, free_shipping,
       logistic_type, official_store_id, seller_state, seller_city, warranty, tags, run_id, fetched_at
from listing_elements
where is_valid and response_id in (select id from winning_responses)
qualify element_no = min(element_no) over (partition by response_id, item_id)
