-- uses: listing_elements, winning_responses
select response_id, element_no, snapshot_date, product_id, item_id,
       case when is_valid then 'repeated_item' when item_id is null then 'no_item_id'
            when seller_id is null then 'no_seller_id' when price is null then 'no_price'
            when price <= 0 then 'price_not_positive' else 'unknown_currency' end as reason
from listing_elements
where response_id in (select id from winning_responses)
qualify element_no is distinct from min(element_no) filter (is_valid) over (partition by response_id, item_id)
