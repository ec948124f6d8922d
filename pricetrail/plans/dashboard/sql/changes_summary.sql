-- uses: aged_price_changes
select count(if(sign(change_pct) = -1, 1, null)) as drops, count(if(sign(change_pct) = 1, 1, null)) as rises
from aged_price_changes
where age < 7
