select product_id, item_id, version_a, version_b
from (select product_id, item_id, version_n as version_a, valid_to from archived_versions)
natural join (select product_id, item_id, version_n as version_b, valid_from from archived_versions)
where version_a < version_b and (valid_to <= valid_from) is not true
