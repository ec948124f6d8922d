-- The valid landed lines as responses. params and payload are equal in value to the stored ones, not in layout.
with records as (
    select file_name, line_no,
           array_to_string([replace(part, '\u0000', '') for part in string_split(line_text, '\\')], '\\') as cleaned,
           if(json_valid(cleaned), cleaned, null) as record
    from (select distinct * from landing_lines)
), typed as (
    select file_name, line_no, record ->> '$.run_id' as run_id, record ->> '$.endpoint' as endpoint,
           record ->> '$.path' as path, ifnull(nullif((record -> '$.params')::text, 'null'), '{}') as params,
           if(json_type(record, '$.status') like '%INT', try_cast(record ->> '$.status' as int), null) as status,
           record ->> '$.product_id' as product_id,
           if(regexp_matches(record ->> '$.fetched_at', 'T.+(Z|[+-]\d\d(:?\d\d)?)$'),
              try_cast(record ->> '$.fetched_at' as timestamptz), null) as fetched_at,
           nullif((record -> '$.payload')::text, 'null') as payload, record ->> '$.payload.name' as payload_name
    from records
)
select file_name, line_no, run_id, timezone('America/Argentina/Buenos_Aires', fetched_at)::date as snapshot_date,
       endpoint, path, params, status, product_id, fetched_at, payload, payload_name
from typed
where columns('^(run_id|endpoint|path|status|fetched_at)$') is not null
