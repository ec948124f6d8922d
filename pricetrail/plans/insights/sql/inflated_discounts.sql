-- uses: scd_listing_prices, stg_listing_prices
select *,
       (((original_price - price) * 100)::hugeint * 100000 // (original_price * 100)::hugeint * 0.001)::decimal(20, 2)
           as claimed_pct,
       (((highest_past_price - price) * 100)::hugeint * 100000 // (highest_past_price * 100)::hugeint * 0.001)
           ::decimal(20, 2) as real_pct
from (
    select listing_version_id, v.seller_id, valid_from, v.price, v.original_price,
           max(d.price) as highest_past_price, count(*) as past_days
    from scd_listing_prices v join stg_listing_prices d using (product_id, item_id)
    where valid_from - snapshot_date between 1 and 30
    group by all
)
where original_price > greatest(price, highest_past_price)
