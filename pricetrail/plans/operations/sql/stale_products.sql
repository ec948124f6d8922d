with loads as (
    select product_id, search, watchlist_id,
           (select max(loaded_at) from api_responses
            where product_id = t.product_id and endpoint = '/products/{id}/items') as last_loaded_at,
           (select max(loaded_at) from api_responses) as newest_load
    from tracked_products t
)
select product_id, search, watchlist_id, last_loaded_at,
       case when last_loaded_at is null then 'never'
            when newest_load > last_loaded_at + interval 50 hours then 'error'
            when newest_load > last_loaded_at + interval 26 hours then 'warn' end as status
from loads
where status is not null
