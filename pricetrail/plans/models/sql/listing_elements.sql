-- Every element of every successful price response, as text and typed.
-- uses: response_results
select *,
       item_id is not null and seller_id is not null and coalesce(price > 0, false)
           and coalesce(currency_id in ('ARS', 'USD'), true) as is_valid
from (
    select id as response_id, element_no::int as element_no, snapshot_date, product_id, run_id, fetched_at,
           element,
           element ->> '$.seller_id' as seller_id_text,
           element ->> '$.price' as price_text,
           element ->> '$.original_price' as original_price_text,
           element ->> '$.shipping.free_shipping' as free_shipping_text,
           element ->> '$.item_id' as item_id,
           case when regexp_full_match(seller_id_text, '[+-]?\d+')
                then try_cast(seller_id_text as bigint) end as seller_id,
           try_cast(price_text as decimal(14, 2)) as price,
           try_cast(original_price_text as decimal(14, 2)) as original_price,
           element ->> '$.currency_id' as currency_id,
           element ->> '$.condition' as condition,
           element ->> '$.listing_type_id' as listing_type_id,
           case free_shipping_text when 'true' then true when 'false' then false end as free_shipping,
           element ->> '$.shipping.logistic_type' as logistic_type,
           element ->> '$.official_store_id' as official_store_id,
           element ->> '$.seller_address.state.name' as seller_state,
           element ->> '$.seller_address.city.name' as seller_city,
           element ->> '$.warranty' as warranty,
           case when json_type(element, '$.tags') = 'ARRAY' then element ->> '$.tags[*]' end as tags
    from (
        select id, snapshot_date, product_id, run_id, fetched_at,
               unnest(results) as element, generate_subscripts(results, 1) as element_no
        from response_results
        where endpoint = '/products/{id}/items' and status = 200
    )
)
