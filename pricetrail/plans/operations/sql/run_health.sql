-- uses: recent_runs
select scope, count(status) as runs, count(*) filter (status <> 'running') as finished,
       avg((status = 'success')::int) filter (status <> 'running') as success_rate,
       max(started_at) filter (status = 'success') as last_success_at,
       (epoch_us(timestamptz '2025-04-25 06:00:00+00') - epoch_us(last_success_at)) / 3.6e9 as hours_since,
       median(duration_s::double) filter (status = 'success') as median_duration_s,
       (hours_since > 26) is true as is_stale
from (values ('recent'), ('all')) scopes(scope)
left join (
    select 'recent' as scope, started_at, status, duration_s from recent_runs
    union all
    select 'all', started_at, status, duration_s from extract_runs
) using (scope)
group by scope
