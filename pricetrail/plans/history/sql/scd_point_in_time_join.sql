-- uses: scd_listing_prices
with fitting as (
    select lookup_id, count(*) over (partition by lookup_id) as fits, listing_version_id, price, valid_from, valid_to
    from price_lookups q join scd_listing_prices v using (product_id)
    where ifnull(q.item_id, v.item_id) = v.item_id
      and as_of_date between valid_from and ifnull(valid_to - 1, as_of_date)
    qualify row_number() over (partition by lookup_id order by price, v.item_id) = 1
)
select lookup_id, ifnull(fits, 0) as matches, listing_version_id, price, valid_from, valid_to
from price_lookups left join fitting using (lookup_id)
