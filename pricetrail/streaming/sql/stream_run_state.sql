select run_id, min(event_at) filter (kind = 'start') as started_at,
       max(event_at) filter (kind = 'finish') as finished_at,
       case when started_at is null then 'orphan'
            when finished_at is not null then last(status order by event_at, event_id) filter (kind = 'finish')
            when (select max(event_at) from run_events) > started_at + interval 1 hour then 'stuck'
            else 'running' end as state
from run_events
where kind in ('start', 'finish')
group by run_id
