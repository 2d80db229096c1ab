-- Stripped seed handles reached by two or more seed rows.
select regexp_replace(handle, '^@+', '') as handle, list_sort(list(handle)) as seed_handles, count(*) as n
from creator_seed group by 1 having count(*) >= 2
