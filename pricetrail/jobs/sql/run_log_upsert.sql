with started as (
    from extract_runs
    union all by name
    (
        select distinct on (run_id) run_id, event_at as started_at, 'running' as status, triggered_by
        from run_events anti join extract_runs using (run_id)
        where kind = 'start'
        order by event_at, event_id
    )
), finishes as (
    select distinct on (run_id) event_at as finished_at, * exclude (event_id, kind, event_at, triggered_by)
    from run_events
    where kind = 'finish'
    order by event_at desc, event_id desc
)
from started anti join finishes using (run_id)
union all by name
select started_at, triggered_by, finishes.* from started join finishes using (run_id)
