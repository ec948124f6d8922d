-- uses: daily_grid
select product_id, search,
       if(length(display_name) > 34, regexp_replace(display_name[:33], '[\s\pZ]+$', '') || '…', display_name)
           as card_name,
       prices, prices[1] as first_price, prices[-1] as last_price,
       100 * (last_price - first_price) / first_price as change_pct
from (
    select product_id, search, display_name, list(min_price order by snapshot_date) as prices
    from daily_grid
    group by all
)
