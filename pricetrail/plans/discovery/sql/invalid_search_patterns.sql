select entry_id, watchlist_id, name, field, pattern
from (unpivot watchlist_searches on include_regex, exclude_regex into name field value pattern)
where try(regexp_matches('', pattern)) is null
