-- uses: search_candidates, stg_products, response_results
with on_offer as (
    select product_id from seller_probes group by product_id
    having first(status order by fetched_at desc, status) = 200
), looked_at as (
    select c.*, ifnull(max_products, 10) as quota
    from search_candidates c join watchlist_searches using (entry_id)
    where accepted
    qualify row_number() over (partition by entry_id order by search_rank) <= 3 * quota::bigint
), wishes as (
    from looked_at semi join on_offer using (product_id)
    qualify search_rank = min(search_rank) over (partition by entry_id, product_id)
), totals as (
    select product_id, last(document ->> '$.paging.total' order by fetched_at, id) as total
    from response_results
    where endpoint = '/products/{id}/items' and status = 200
    group by product_id
)
select entry_id, row_number() over (partition by entry_id order by search_rank)::int as place, product_id,
       coalesce(nullif(p.name, ''), wishes.name, '') as name, wishes.domain_id,
       if(regexp_full_match(total, '[+-]?\d+'), try_cast(total as bigint), null) as sellers,
       tracked_products.search as tracked_search
from wishes
left join stg_products p using (product_id)
left join totals using (product_id)
left join tracked_products using (product_id)
qualify place <= quota
