-- uses: run_table
select strptime(started_text[:10], '%d/%m/%Y')::date as run_date, status_label, count(*) as runs
from run_table
group by all
