from (select product_id, item_id, count(*) filter (is_current) as current_versions from archived_versions group by all)
where current_versions >= 2
