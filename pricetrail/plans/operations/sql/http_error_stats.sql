with logged as (
    select timezone('America/Argentina/Buenos_Aires', started_at)::date as run_date,
           if(json_valid(http), http, null) as stats
    from extract_runs
), counters as (
    select run_date, entry.key as counter, entry.type, entry.value
    from logged, json_each(stats) entry
    where entry.key in ('requests', 'retries', 'rate_limited')
    union all
    select run_date, 'error_' || entry.key, entry.type, entry.value
    from logged, json_each(stats, '$.errors') entry
    where json_type(stats, '$.errors') = 'OBJECT'
)
select run_date, counter, sum(value::bigint)::bigint as total, count(*) filter (value::bigint > 0) as runs
from counters
where type in ('BIGINT', 'UBIGINT')
group by all
