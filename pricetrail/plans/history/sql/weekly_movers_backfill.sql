-- uses: fct_product_daily
with based as (
    select product_id, snapshot_date as as_of_date, min_price as current_price,
           (select coalesce(max(snapshot_date) filter (snapshot_date <= f.snapshot_date - 7), min(snapshot_date))
            from fct_product_daily where product_id = f.product_id) as base_date
    from fct_product_daily f
), priced as (
    select based.*, min_price as base_price,
           (current_price * 100)::hugeint as now_cents, (min_price * 100)::hugeint as base_cents
    from based join fct_product_daily f on f.product_id = based.product_id and f.snapshot_date = base_date
)
select as_of_date, product_id, base_date, base_price, current_price,
       ((now_cents - base_cents) * 100000 // base_cents * 0.001)::decimal(20, 2) as change_pct,
       rank() over (partition by as_of_date order by (now_cents << 80) // base_cents) as drop_rank
from priced
