-- uses: fct_price_changes
select price_change_id, change_date, change_pct, rank() over (order by change_pct) as drop_rank,
       percent_rank() over (order by change_pct) as rank_share
from fct_price_changes
