-- uses: weekly_movers_backfill, fct_product_daily, dim_product
select m.product_id, name, display_name, search, base_date, as_of_date,
       date_diff('day', base_date, as_of_date)::int as days_compared, base_price, current_price,
       (current_price - base_price)::decimal(14, 2) as change_amount, change_pct, sellers, drop_rank
from weekly_movers_backfill m
join fct_product_daily f on f.product_id = m.product_id and f.snapshot_date = m.as_of_date
left join dim_product p on p.product_id = m.product_id
qualify as_of_date = max(as_of_date) over ()
