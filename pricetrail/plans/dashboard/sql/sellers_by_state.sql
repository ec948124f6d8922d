-- uses: stg_listing_prices, dim_seller
select state, count(*) as sellers, row_number() over (order by count(*) desc, state) as row_no
from (select seller_id, ifnull(seller_state, 'Sin dato') as state from dim_seller)
where seller_id in (select seller_id from stg_listing_prices qualify snapshot_date = max(snapshot_date) over ())
group by state
