select run_id, endpoint, status::int as status, count(*) as responses,
       count(distinct (path, params, fetched_at)) as requests,
       min(fetched_at) as first_fetched_at, max(fetched_at) as last_fetched_at
from api_responses
group by all
