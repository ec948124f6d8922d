select snapshot_date, product_id, count(*) filter (delay > 3) as late_responses,
       count(*) filter (delay <= 3) as timely_responses, max(delay)::int as max_delay_days,
       last(delay order by fetched_at, id) > 3 as needs_backfill
from (
    select *, timezone('America/Argentina/Buenos_Aires', loaded_at)::date - snapshot_date as delay
    from api_responses
    where endpoint = '/products/{id}/items' and product_id is not null
)
group by snapshot_date, product_id
having late_responses > 0
