-- uses: tracked_needs_refresh, discover_products
with renewed as (
    from tracked_products where not exists (from tracked_needs_refresh where needs_refresh)
    union all by name
    select product_id, name, search, watchlist_id, (select max(started_at) from extract_runs) as refreshed_at,
           sha256(body)[:16] as watchlist_fingerprint
    from discover_products left join watchlists using (watchlist_id)
    where exists (from tracked_needs_refresh where needs_refresh)
)
select product_id,
       case when old.product_id is null then 'added' when renewed.product_id is null then 'removed'
            when old.search = renewed.search and old.watchlist_id = renewed.watchlist_id then 'kept'
            else 'moved' end as outcome,
       old.search as old_search, renewed.search as new_search, renewed.name, renewed.refreshed_at,
       renewed.watchlist_fingerprint
from tracked_products old full join renewed using (product_id)
