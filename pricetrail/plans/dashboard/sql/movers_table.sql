-- uses: mart_weekly_movers
select product_id, display_name, search, days_compared, base_price, current_price, change_pct,
       row_number() over (order by change_pct, display_name nulls last, product_id) as row_no,
       case when change_pct < -0.05 then 'drop' when change_pct > 0.05 then 'rise' else 'unchanged' end
           as direction,
       count(*) filter (abs(change_pct) <= 0.05) over () as unchanged_products,
       max(days_compared) over () >= 7 as full_week
from mart_weekly_movers
