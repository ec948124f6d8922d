-- uses: listing_elements, winning_responses
with judged as (
    select response_id, element_no, snapshot_date, product_id, item_id,
           item_id is null as item_id_not_null,
           seller_id is null as seller_id_not_null,
           price is null as price_not_null,
           price <= 0 as price_positive,
           currency_id not in ('ARS', 'USD') as currency_accepted,
           condition not in ('new', 'used', 'refurbished', 'not_specified') as condition_accepted,
           count(item_id) over (partition by response_id, item_id) > 1 as listing_day_unique
    from listing_elements
    where response_id in (select id from winning_responses)
)
select response_id, element_no, rule, if(rule = 'condition_accepted', 'warn', 'error') as severity,
       snapshot_date, product_id, item_id
from (
    unpivot judged on columns(* exclude (response_id, element_no, snapshot_date, product_id, item_id))
    into name rule value broken
)
where broken
