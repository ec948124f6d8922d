-- uses: listing_elements
select field,
       case kind when 'VARCHAR' then 'string' when 'BIGINT' then 'number' when 'UBIGINT' then 'number'
            when 'DOUBLE' then 'number' else lower(kind) end as json_type,
       count(*) as occurrences, min(snapshot_date) as first_date, max(snapshot_date) as last_date
from (
    select snapshot_date, unnest(json_keys(element)) as field, unnest(json_type(element, '$.*')) as kind
    from listing_elements
    where json_type(element) = 'OBJECT'
)
group by 1, 2
