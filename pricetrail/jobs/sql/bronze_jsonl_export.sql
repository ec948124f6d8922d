-- uses: response_results
select snapshot_date, endpoint, status::int as status, count(*) as records, count(distinct run_id) as runs,
       count(distinct product_id) as products, ifnull(sum(len(results)), 0)::bigint as elements,
       min(fetched_at) as first_fetched_at, max(fetched_at) as last_fetched_at
from response_results
group by all
