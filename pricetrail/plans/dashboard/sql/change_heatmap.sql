-- uses: daily_grid, fct_product_daily
pivot (
    select display_name, min_price_change_pct,
           printf('d%02d', (select max(snapshot_date) from fct_product_daily) - snapshot_date) as cell
    from daily_grid
    where display_name is not null
    qualify row_number() over (partition by display_name, snapshot_date order by search, product_id) = 1
)
on cell in ('d00', 'd01', 'd02', 'd03', 'd04', 'd05', 'd06', 'd07', 'd08', 'd09',
            'd10', 'd11', 'd12', 'd13', 'd14', 'd15', 'd16', 'd17', 'd18', 'd19',
            'd20', 'd21', 'd22', 'd23', 'd24', 'd25', 'd26', 'd27', 'd28', 'd29')
using first(min_price_change_pct)
