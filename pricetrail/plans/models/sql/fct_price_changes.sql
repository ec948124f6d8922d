-- uses: scd_listing_prices
select later.listing_version_id as price_change_id, later.valid_from as change_date, later.product_id,
       later.item_id, later.seller_id, earlier.price as previous_price, later.price as new_price,
       (later.price - earlier.price)::decimal(14, 2) as change_amount,
       ((change_amount * 100)::hugeint * 100000 // (earlier.price * 100)::hugeint * 0.001)::decimal(20, 2)
           as change_pct
from scd_listing_prices earlier
join scd_listing_prices later
    on later.product_id = earlier.product_id and later.item_id = earlier.item_id
   and later.version_n = earlier.version_n + 1 and later.price <> earlier.price
