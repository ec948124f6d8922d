-- uses: catalogue_details
select * exclude (id, snapshot_date)
from catalogue_details
qualify (detail_fetched_at, id) = max((detail_fetched_at, id)) over (partition by product_id)
