-- uses: fct_product_daily
select product_id, snapshot_date, unnest(['Más barato', 'Mediana']) as series,
       unnest([min_price, median_price]) as price, max_price, sellers,
       strftime(snapshot_date, '%d/%m') as day_label
from fct_product_daily
