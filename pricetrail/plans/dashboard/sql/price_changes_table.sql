-- uses: recent_price_changes
select price_change_id, strftime(change_date, '%d/%m') as day_label, product_name,
       amounts[1] as before_text, amounts[2] as after_text, amounts[3] as amount_text,
       ['-', '', '+'][sign(tenths) + 2] || abs(tenths) // 10 || ',' || abs(tenths) % 10 || ' %' as pct_text
from (
    select *,
           [if(amount < 0, '-$ ', '$ ') || format('{:t.}', round_even(abs(amount), 0)::bigint)
            for amount in [previous_price, new_price, change_amount]] as amounts,
           round_even(change_pct * 10, 0)::bigint as tenths
    from recent_price_changes
)
