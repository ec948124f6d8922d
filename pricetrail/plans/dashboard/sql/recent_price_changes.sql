-- uses: aged_price_changes, dim_product
select price_change_id, change_date, display_name as product_name, search, item_id, previous_price, new_price,
       change_amount, change_pct, row_number() over (order by age, change_pct, price_change_id) as row_no
from aged_price_changes natural join dim_product
where age <= 30
