-- Every response with its payload as JSON and its results array, each null where there is none.
select *,
       case when json_type(document, '$.results') = 'ARRAY'
            then json_extract(document, '$.results[*]') end as results
from (select *, case when json_valid(payload) then payload end as document from api_responses)
