select run_id, row_number() over (order by started_at desc, run_id desc)::int as row_no, started_at,
       duration_s, status, triggered_by, discovery, products, listings
from extract_runs
qualify row_no <= 60
