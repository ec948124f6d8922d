-- uses: aged_price_changes, dim_product
select period_days, count(*) filter (change_pct < 0) as drops, count(*) filter (change_pct > 0) as rises,
       median(change_pct::double) as median_change_pct
from (values (7), (14), (30), (90)) periods(period_days)
left join (from aged_price_changes natural join dim_product where search is not null) on age <= period_days
group by period_days
