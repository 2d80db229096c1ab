-- Per active seed handle, what the last load failed to refresh.
with last as (
    select cast(max(loaded_at) as date) as day
    from (select loaded_at from raw_creators union all select loaded_at from raw_posts)
), handles as (
    select distinct regexp_replace(handle, '^@+', '') as handle from creator_seed where active
), due as (
    select channel_id, count(*) as posts, min(loaded_at) as oldest_load,
           count(*) - count(*) filter (where cast(loaded_at as date) = (select day from last)) as stale
    from raw_posts where published_at >= timestamp '2026-01-01 00:00:00' group by channel_id
)
select h.handle,
       case when c.handle is null then 'missing'
            when cast(c.loaded_at as date) = (select day from last) then 'fresh' else 'stale' end as creator_state,
       coalesce(d.posts, 0) as due_posts, coalesce(d.stale, 0) as stale_posts, d.oldest_load
from handles h left join raw_creators c on c.handle = h.handle left join due d on d.channel_id = c.channel_id
