-- uses: landed_records
select file_name, count(run_id) as loaded, count(*) - count(run_id) as quarantined,
       min(snapshot_date) as first_date, max(snapshot_date) as last_date
from (select distinct file_name, line_no from landing_lines) natural left join landed_records
group by file_name
