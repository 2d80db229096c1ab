-- Per creator, top three posts by likes, ties kept, NULL likes first.
with cp as (
    select c.handle, p.title, p.published_at, p.likes
    from raw_posts p join raw_creators c on p.channel_id = c.channel_id
    where p.published_at is not null
), ranked as (
    select handle, title, likes, published_at,
           rank() over (partition by handle order by likes desc nulls first) as rank
    from cp
)
select handle, title, likes, published_at, cast(rank as integer) as rank
from ranked where rank <= 3
