-- DuckDB divides decimals as doubles, so percents are worked out in whole numbers, here and elsewhere:
-- the quotient is cut after three decimals, which the cast then takes to two, halves away from zero.
-- uses: stg_listing_prices
select listing_day_id, snapshot_date, product_id, item_id, seller_id, price, original_price,
       if(original_price > price,
          ((original_price - price) * 100)::hugeint * 100000 // (original_price * 100)::hugeint * 0.001,
          null)::decimal(20, 2) as discount_pct,
       currency_id, condition, listing_type_id, free_shipping, logistic_type,
       logistic_type = 'fulfillment' as is_full
from stg_listing_prices
