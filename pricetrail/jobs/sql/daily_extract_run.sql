-- uses: landed_records
with ranked as (
    select *, endpoint = '/products/{id}/items' and product_id is not null and row_number() over (
                  partition by run_id, endpoint, product_id order by fetched_at desc, file_name desc, line_no desc
              ) = 1 as counts
    from landed_records
)
select run_id, min(fetched_at) as started_at, max(fetched_at) as finished_at,
       ((epoch_us(finished_at) - epoch_us(started_at)) * 0.000001)::decimal(10, 1) as duration_s,
       if(bool_or(counts), 'success', 'failed') as status,
       bool_or(endpoint in ('/products/search', '/products/{id}')) as discovery,
       (sum(1) filter (counts))::bigint as products,
       (sum((ranked.status = 200)::int) filter (counts))::bigint as products_with_sellers,
       products - products_with_sellers as products_without_sellers,
       (sum(if(ranked.status = 200, ifnull(json_array_length(payload, '$.results'), 0), 0)) filter (counts))::bigint
           as listings
from ranked
group by run_id
