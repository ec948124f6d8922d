-- uses: catalogue_details
with daily as (
    select distinct on (product_id, snapshot_date) * from catalogue_details order by detail_fetched_at desc, id desc
), stretches as (
    select product_id, name, catalog_status, brand, model, color, snapshot_date,
           rank() over (partition by product_id order by snapshot_date)
           - rank() over (partition by product_id, name, catalog_status, brand, model, color order by snapshot_date)
               as stretch
    from daily
), versions as (
    select * exclude (snapshot_date), min(snapshot_date) as valid_from, count(*) as days_observed
    from stretches
    group by all
)
select product_id, rank() over in_order as version_n, name, catalog_status, brand, model, color, valid_from,
       lead(valid_from) over in_order as valid_to, days_observed
from versions
window in_order as (partition by product_id order by valid_from)
