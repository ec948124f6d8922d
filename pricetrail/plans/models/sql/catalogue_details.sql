-- Every successful detail response, typed.
-- uses: response_results
select id, snapshot_date, product_id,
       document ->> '$.name' as name,
       document ->> '$.domain_id' as domain_id,
       document ->> '$.family_name' as family_name,
       document ->> '$.status' as catalog_status,
       texts[list_position(ids, 'BRAND')] as brand,
       texts[list_position(ids, 'LINE')] as line,
       texts[list_position(ids, 'MODEL')] as model,
       texts[list_position(ids, 'COLOR')] as color,
       texts[list_position(ids, 'INTERNAL_MEMORY')] as internal_memory,
       texts[list_position(ids, 'RAM')] as ram,
       fetched_at as detail_fetched_at
from (
    select *,
           [entry ->> '$.id' for entry in json_extract(document, '$.attributes[*]')] as ids,
           [entry ->> '$.value_name' for entry in json_extract(document, '$.attributes[*]')] as texts
    from response_results
    where endpoint = '/products/{id}' and status = 200 and product_id is not null
)
