-- uses: response_results
with stored as (
    select run_id, count(*) as answers, sum(len(results)) filter (status = 200) as elements
    from response_results
    where endpoint = '/products/{id}/items'
    group by run_id
), figures as (
    select run_id, status, products::bigint as logged_products, listings::bigint as logged_listings,
           ifnull(answers, 0) as stored_products, ifnull(elements, 0)::bigint as stored_listings
    from extract_runs full join stored using (run_id)
)
select run_id, 'unlogged' as problem, * exclude (run_id, status) from figures where status is null
union all
select run_id, 'unfinished', * exclude (run_id, status) from figures where status <> 'success' and stored_products > 0
union all
select run_id, 'mismatch', * exclude (run_id, status) from figures
where status = 'success' and (logged_products = stored_products and logged_listings = stored_listings) is not true
