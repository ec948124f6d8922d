select product_id, name, domain_id, search, row_number() over (order by search, product_id) as row_no
from tracked_products
