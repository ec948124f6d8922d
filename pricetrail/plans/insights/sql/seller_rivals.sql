-- uses: stg_listing_prices
with offers as (
    select product_id, snapshot_date, seller_id, min(price) as price from stg_listing_prices group by all
)
select own.seller_id, other.seller_id as rival_id,
       row_number() over (partition by own.seller_id order by count(*) desc, other.seller_id)::int as place,
       count(*) as meetings, count(distinct product_id) as products,
       count(*) filter (own.price < other.price) as wins, count(*) filter (own.price > other.price) as losses
from offers own join offers other using (product_id, snapshot_date)
where own.seller_id <> other.seller_id
group by own.seller_id, other.seller_id
qualify place <= 5
