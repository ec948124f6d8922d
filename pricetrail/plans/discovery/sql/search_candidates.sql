-- uses: response_results, invalid_search_patterns
with pages as (
    select asked ->> '$.q' as query_text, ifnull(asked ->> '$.domain_id', '') as asked_domain,
           try_cast(asked ->> '$.offset' as bigint) as page_offset, results
    from (select *, if(json_valid(params), params, null) as asked from response_results)
    where endpoint = '/products/search' and status = 200 and page_offset between 0 and 100
    qualify row_number() over (partition by query_text, asked_domain, page_offset order by fetched_at desc, id desc) = 1
), hits as (
    select * exclude (results), unnest(results) as hit, generate_subscripts(results, 1) as hit_no from pages
), texts as (
    select *, [entry ->> '$.value_name' for entry in json_extract(hit, '$.attributes[*]')
               if (entry ->> '$.id') = 'MODEL'][-1] as model,
           concat_ws(' ', nullif(model, ''), nullif(hit ->> '$.name', '')) as match_text
    from hits
    where (hit ->> '$.id') <> ''
)
select entry_id, row_number() over (partition by entry_id order by page_offset, hit_no)::int as search_rank,
       hit ->> '$.id' as product_id, hit ->> '$.name' as name, hit ->> '$.domain_id' as domain_id,
       case when entry_id in (select entry_id from invalid_search_patterns) then false
            else regexp_matches(match_text, ifnull(include_regex, ''), 'i')
                 and regexp_matches(match_text, nullif(exclude_regex, ''), 'i') is not true end as accepted
from watchlist_searches s
join texts t on t.query_text = s.query_text and asked_domain = ifnull(s.domain_id, '')
