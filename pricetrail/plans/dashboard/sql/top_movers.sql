-- uses: mart_weekly_movers
select side, place::int as place, product_id, display_name, current_price, change_amount, change_pct
from (
    select 'drop' as side, row_number() over (order by change_pct, display_name nulls last, product_id) as place, *
    from mart_weekly_movers where change_pct < 0
    union all
    select 'rise', row_number() over (order by change_pct desc, display_name nulls last, product_id), *
    from mart_weekly_movers where change_pct > 0
)
where place <= 5
