-- uses: scd_listing_prices, stg_listing_prices
select product_id, item_id, as_of_date, seller_id, version_n, price, original_price, valid_from, valid_to,
       (as_of_date - valid_from)::int as days_in_force
from (select *, (select max(snapshot_date) - 14 from stg_listing_prices) as as_of_date from scd_listing_prices)
where days_in_force >= 0 and (valid_to <= as_of_date) is not true
