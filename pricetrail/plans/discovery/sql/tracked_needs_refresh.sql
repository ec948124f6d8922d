select *, reason is not null as needs_refresh
from (
    select watchlist_id, count(product_id) as tracked, min(refreshed_at) as oldest_refresh,
           case when tracked = 0 then 'empty'
                when bool_or(watchlist_fingerprint <> sha256(body)[:16]) then 'changed'
                when (select max(started_at) from extract_runs) > oldest_refresh + interval 168 hours then 'stale'
           end as reason
    from watchlists left join tracked_products using (watchlist_id)
    group by watchlist_id
)
