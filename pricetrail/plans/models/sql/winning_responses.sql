-- The last price response of each product and day, of any status.
select id, snapshot_date, product_id
from api_responses
where endpoint = '/products/{id}/items' and product_id is not null
qualify row_number() over (partition by snapshot_date, product_id order by fetched_at desc, id desc) = 1
