-- uses: parse_product_refs, stg_products
select distinct on (product_id) product_id, ifnull(name, '') as name, domain_id, search, watchlist_id
from parse_product_refs join stg_products using (product_id)
order by pin_id
