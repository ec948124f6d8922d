-- uses: searched_products, search_candidates
select entry_id, search, hits, len(turned_down) as rejected, chosen_products, turned_down[:15] as rejected_names,
       len(turned_down[16:]) as more_rejected
from (
    select entry_id, name as search,
           (select count(*) from search_candidates where entry_id = s.entry_id) as hits,
           array(select product_id from searched_products where entry_id = s.entry_id order by search_rank)
               as chosen_products,
           array(select ifnull(c.name, product_id) from search_candidates c
                 where entry_id = s.entry_id and not accepted order by search_rank) as turned_down
    from watchlist_searches s
)
