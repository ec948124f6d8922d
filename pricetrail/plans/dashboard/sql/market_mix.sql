-- uses: fct_listing_daily, dim_seller
select count(*) as listings,
       avg((free_shipping is true)::int) as free_shipping_share,
       avg((is_full is true)::int) as full_share,
       avg(is_official_store::int) as official_share,
       avg(((discount_pct > 0) is true)::int) as discounted_share,
       avg(nullif(discount_pct, 0)) as avg_discount
from (from fct_listing_daily qualify snapshot_date = max(snapshot_date) over ())
join dim_seller using (seller_id)
