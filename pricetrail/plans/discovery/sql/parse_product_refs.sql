select pin_id, watchlist_id,
       case when pasted is null then 'missing'
            when regexp_full_match(pasted, '[A-Za-z]{3}[0-9]+') then 'id'
            when regexp_matches(pasted, '/p/[A-Z]{3}[0-9]') then 'link'
            when regexp_matches('/' || pasted, '/[A-Z]{3}-[0-9]') then 'listing'
            else 'unknown' end as outcome,
       case outcome when 'id' then upper(pasted)
            when 'link' then regexp_extract(pasted, '/p/([A-Z]{3}[0-9]+)', 1) end as product_id,
       ifnull(group_name, 'favoritos') as search
from (
    select *, coalesce(nullif(url, ''), nullif(product_ref, '')) as given,
           regexp_replace(given, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') as pasted
    from watchlist_pins
)
