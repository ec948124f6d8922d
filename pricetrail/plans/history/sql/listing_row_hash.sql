-- uses: stg_listing_prices
select listing_day_id, row_hash,
       row_hash <> lag(row_hash, 1, '') over (partition by product_id, item_id order by snapshot_date) as changed
from (
    select *, [price::text, original_price::text, free_shipping::text, logistic_type, listing_type_id] as terms,
           md5(array_to_string([ifnull(term, '∅') for term in terms], '|')) as row_hash
    from stg_listing_prices
)
