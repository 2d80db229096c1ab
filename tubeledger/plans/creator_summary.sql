-- One summary row per raw creator.
select c.handle, c.channel_id, count(p.video_id)::bigint as posts, count(p.published_at)::bigint as dated_posts,
       min(p.published_at) as first_published, max(p.published_at) as last_published,
       coalesce(sum(p.views), 0)::bigint as total_views, coalesce(sum(p.likes), 0)::bigint as total_likes
from raw_creators c left join raw_posts p on p.channel_id = c.channel_id
group by c.handle, c.channel_id
