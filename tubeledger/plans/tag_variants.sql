-- Raw spellings behind each normalised tag.
with occ as (select unnest(tags) as variant from raw_posts)
select lower(trim(variant, ' ')) as tag, variant, count(*)::bigint as occurrences
from occ where variant is not null group by all
