-- uses: recent_price_changes
select change_date, if(change_pct < 0, 'Baja', 'Suba') as direction, count(*) as changes
from recent_price_changes
where search is not null
group by all
