select to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) as window_start, endpoint, count(*) as responses,
       count(*) filter (status = 404) as not_found,
       count(*) filter (loaded_at > fetched_at + interval 1 hour) as late, max(loaded_at) as last_loaded_at
from api_responses
group by all
