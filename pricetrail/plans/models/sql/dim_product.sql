-- These patterns consume the character beside a word, which hides its neighbour. So whole words are marked
-- in two passes, and spelled out afterwards.
-- uses: stg_products
select p.product_id, p.name,
       trim(list_reduce(
           [
               [p.name],
               ['_', ' '],
               ['[[:space:]]+,', ','],
               ['(\d)[[:space:]]*gb([^\pL\p{Nd}]|$)', '\1 GB\2'],
               ['(\d)[[:space:]]*tb([^\pL\p{Nd}]|$)', '\1 TB\2'],
               ['(^|[^\pL\p{Nd}])iphone([^\pL\p{Nd}]|$)', '\1' || chr(1) || '\2'],
               ['(^|[^\pL\p{Nd}])iphone([^\pL\p{Nd}]|$)', '\1' || chr(1) || '\2'],
               ['(^|[^\pL\p{Nd}])playstation([^\pL\p{Nd}]|$)', '\1' || chr(2) || '\2'],
               ['(^|[^\pL\p{Nd}])playstation([^\pL\p{Nd}]|$)', '\1' || chr(2) || '\2'],
               [chr(1), 'iPhone'],
               [chr(2), 'PlayStation'],
               ['(\d)g([^\pL\p{Nd}]|$)', '\1G\2'],
               ['[[:space:]]{2,}', ' ']
           ],
           lambda so_far, rule: [regexp_replace(so_far[1], rule[1], rule[2], 'gi')]
       )[1], ' ') as display_name,
       brand, line, model, color, internal_memory, ram, p.domain_id,
       (select search from tracked_products t where t.product_id = p.product_id) as search,
       p.product_id in (select product_id from tracked_products) as is_tracked
from stg_products p
