-- uses: response_results
with answers as (
    select distinct on (run_id, product_id) run_id, status, len(results) as listings
    from response_results
    where endpoint = '/products/{id}/items' and product_id is not null
    order by fetched_at desc, id desc
), counts as (
    select run_id, count(*) as products, count(*) filter (status = 200) as products_with_sellers,
           count(*) filter (status <> 200) as products_without_sellers,
           ifnull(sum(listings) filter (status = 200), 0)::bigint as listings
    from answers
    group by run_id
), spans as (
    select run_id, min(fetched_at) as started_at, max(fetched_at) as finished_at,
           bool_or(endpoint in ('/products/search', '/products/{id}')) as discovery
    from api_responses
    group by run_id
)
select run_id, started_at, finished_at,
       ((epoch_us(finished_at) - epoch_us(started_at)) * 0.000001)::decimal(10, 1) as duration_s,
       if(products is null, 'failed', 'success') as status, discovery, counts.* exclude (run_id)
from spans left join counts using (run_id)
