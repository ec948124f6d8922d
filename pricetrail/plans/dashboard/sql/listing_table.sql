-- uses: product_listings
select product_id, item_id, ifnull(amounts[1], '—') as price_text, ifnull(amounts[2], '—') as original_price_text,
       ifnull(tenths // 10 || ',' || tenths % 10 || ' %', '—') as discount_text,
       case ifnull(condition, '') when 'new' then 'Nuevo' when 'used' then 'Usado'
            when 'refurbished' then 'Reacondicionado' when '' then '—' else condition end as condition_text,
       free_shipping is true as free_shipping, is_full is true as is_full,
       is_official_store is true as is_official_store,
       ifnull(nullif(concat_ws(', ', nullif(seller_city, ''), nullif(seller_state, '')), ''), '—') as location_text,
       'https://ofertas.tienda.example/' || item_id[:3] || '-' || item_id[4:] as url
from (
    select *,
           [if(amount < 0, '-$ ', '$ ') || format('{:t.}', round_even(abs(amount), 0)::bigint)
            for amount in [price, original_price]] as amounts,
           round_even(discount_pct * 10, 0)::bigint as tenths
    from product_listings
)
