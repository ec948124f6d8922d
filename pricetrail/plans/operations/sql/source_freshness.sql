select ifnull(endpoint, 'all') as scope, max(loaded_at) as last_loaded_at,
       (epoch_us(timestamptz '2025-04-25 06:00:00+00') - epoch_us(last_loaded_at)) / 3.6e9 as age_hours,
       case when age_hours > 50 then 'error' when age_hours > 26 then 'warn' else 'pass' end as status
from api_responses
group by rollup (endpoint)
