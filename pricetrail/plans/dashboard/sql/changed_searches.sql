-- uses: recent_price_changes
select search, min(row_no) as first_row_no, row_number() over (order by min(row_no)) as place
from recent_price_changes
where search is not null
group by search
