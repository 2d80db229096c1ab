-- Per creator and month: posts, summed views and likes, likes per view.
with cp as (
    select c.handle, c.title as channel_title, p.video_id, p.title, p.published_at,
           strftime(p.published_at, '%Y/%m') as year_month, p.views, p.likes, p.tags
    from raw_posts p join raw_creators c on p.channel_id = c.channel_id
    where p.published_at is not null
)
select handle, year_month, count(*)::bigint as posts, coalesce(sum(views), 0)::bigint as views,
       coalesce(sum(likes), 0)::bigint as likes,
       case when coalesce(sum(views), 0) = 0 then null
            else coalesce(sum(likes), 0)::double / coalesce(sum(views), 0)::double end as like_rate
from cp group by all
