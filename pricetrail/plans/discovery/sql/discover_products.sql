-- uses: pinned_products, searched_products, search_candidates, stg_products
select *, null::bigint as entry_id from pinned_products
union all
select product_id, coalesce(nullif(p.name, ''), c.name, ''), c.domain_id, s.name, watchlist_id, entry_id
from searched_products
natural join search_candidates c
join watchlist_searches s using (entry_id)
left join stg_products p using (product_id)
