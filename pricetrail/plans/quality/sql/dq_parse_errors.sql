-- uses: listing_elements, response_results
select response_id, element_no, field, raw_value
from (
    select response_id, element_no,
           unnest(['seller_id', 'price', 'original_price', 'free_shipping']) as field,
           unnest([seller_id_text, price_text, original_price_text, free_shipping_text]) as raw_value,
           unnest([seller_id is null, price is null, original_price is null, free_shipping is null]) as unread
    from listing_elements
)
where unread and raw_value is not null
union all
select id, 0, 'results', null
from response_results
where endpoint = '/products/{id}/items' and status = 200 and results is null
