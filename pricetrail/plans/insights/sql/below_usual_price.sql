-- uses: fct_product_daily
with recalled as (
    select today.snapshot_date, today.product_id, today.min_price, today.price_gap_pct, count(*) as history_days,
           ceil(median((past.min_price * 100)::bigint))::hugeint as usual_cents
    from fct_product_daily today
    join fct_product_daily past
        on past.product_id = today.product_id and today.snapshot_date - past.snapshot_date between 1 and 30
    group by all
)
select snapshot_date, product_id, min_price, (usual_cents * 0.01)::decimal(14, 2) as usual_price, history_days,
       ((usual_cents - (min_price * 100)::hugeint) * 100000 // usual_cents * 0.001)::decimal(20, 2) as saving_pct,
       price_gap_pct
from recalled
where history_days >= 7 and min_price <= 0.95 * usual_price
