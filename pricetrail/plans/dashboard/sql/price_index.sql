-- uses: fct_product_daily
with rebased as (
    select snapshot_date,
           min_price / arg_min(min_price, snapshot_date) over (partition by product_id) * 100 as level
    from fct_product_daily
)
select snapshot_date, favg(level)::decimal(30, 10)::decimal(20, 2) as price_index,
       (price_index - 100)::decimal(20, 2) as index_delta, count(*) as products
from rebased
group by snapshot_date
