-- Price changes with the days from each to the newest date with listings.
-- uses: fct_price_changes, stg_listing_prices
select *, date_diff('day', change_date, (select max(snapshot_date) from stg_listing_prices)) as age
from fct_price_changes
