-- However the responses fall into batches, the result is that of the batch model.
-- uses: scd_listing_prices
from scd_listing_prices
