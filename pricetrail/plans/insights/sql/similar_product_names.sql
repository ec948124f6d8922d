-- uses: dim_product
with words as (
    select *, count(*) over (partition by product_id) as size
    from (
        select distinct product_id, unnest(regexp_extract_all(lower(display_name), '[\pL\p{Nd}]+')) as word
        from dim_product
    )
)
select a.product_id as product_a, b.product_id as product_b, count(*) / (a.size + b.size - count(*)) as similarity
from words a join words b on a.word = b.word and a.product_id < b.product_id
group by a.product_id, b.product_id, a.size, b.size
having similarity >= 0.8
