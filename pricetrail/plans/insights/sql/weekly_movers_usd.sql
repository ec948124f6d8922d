-- uses: stg_listing_prices
with daily as (
    select product_id, snapshot_date, min(if(currency_id = 'USD', price::double, price / ars_per_usd)) as usd
    from stg_listing_prices
    asof left join (
        select distinct on (rate_date) * from usd_rates where ars_per_usd > 0
        order by published_at desc, ars_per_usd desc
    ) on snapshot_date >= rate_date
    group by all
    having usd is not null
), latest as (
    from daily qualify snapshot_date = max(snapshot_date) over ()
)
select distinct on (product_id) product_id, latest.snapshot_date as as_of_date, base.snapshot_date as base_date,
       base.usd as base_usd, latest.usd as current_usd, latest.usd / base.usd as usd_ratio
from latest join daily base using (product_id)
order by if(base_date <= as_of_date - 7, base_date, null) desc nulls last, base_date
