-- The entries really take turns here: each step of the recursion is one entry, and carries all that is taken.
-- uses: pinned_products, search_candidates
with recursive on_offer as (
    select product_id from seller_probes group by product_id
    having first(status order by fetched_at desc, status) = 200
), looked_at as (
    select entry_id, search_rank, product_id, ifnull(max_products, 10) as quota
    from search_candidates join watchlist_searches using (entry_id)
    where accepted
    qualify row_number() over (partition by entry_id order by search_rank) <= 3 * quota::bigint
), wishes as (
    select entry_id, quota, product_id, min(search_rank) as search_rank
    from looked_at semi join on_offer using (product_id)
    group by all
), queue as materialized (
    select row_number() over (order by entry_id) as turn, entry_id, quota,
           list(product_id order by search_rank) as wanted
    from wishes
    group by entry_id, quota
), turns as (
    select 0::bigint as turn, null::bigint as entry_id, []::text[] as picks,
           ifnull(list(product_id), []) as taken_before
    from pinned_products
    union all
    select queue.turn, queue.entry_id,
           [wish for wish in wanted if not list_contains(taken_before || picks, wish)][:quota], taken_before || picks
    from turns join queue on queue.turn = turns.turn + 1
)
select entry_id, product_id, search_rank
from (select entry_id, unnest(picks) as product_id from turns) natural join wishes
