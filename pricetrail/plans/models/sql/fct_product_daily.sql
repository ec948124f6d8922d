-- uses: stg_listing_prices
with ladders as (
    select snapshot_date, product_id, list((price * 100)::hugeint order by price) as cents,
           min(if(condition = 'new', price, null)) as min_price_new,
           count(nullif(free_shipping, false)) as sellers_free_shipping
    from stg_listing_prices
    group by snapshot_date, product_id
), compared as (
    select ladders.*, earlier.cents[1] as earlier_cents
    from ladders asof left join ladders earlier
        on earlier.product_id = ladders.product_id and ladders.snapshot_date > earlier.snapshot_date
)
select concat_ws('|', snapshot_date, product_id) as product_day_id, snapshot_date, product_id,
       len(cents) as sellers,
       (cents[1] * 0.01)::decimal(14, 2) as min_price,
       ((cents[(sellers + 1) // 2] + cents[sellers // 2 + 1]) * 0.005)::decimal(14, 2) as median_price,
       (cents[-1] * 0.01)::decimal(14, 2) as max_price,
       (cents[2] * 0.01)::decimal(14, 2) as second_min_price,
       ((cents[2] - cents[1]) * 100000 // cents[1] * 0.001)::decimal(20, 2) as price_gap_pct,
       min_price_new, sellers_free_shipping,
       (earlier_cents * 0.01)::decimal(14, 2) as prev_min_price,
       ((cents[1] - earlier_cents) * 100000 // earlier_cents * 0.001)::decimal(20, 2) as min_price_change_pct
from compared
