-- Per normalised tag over creator posts: posts and creators using it, average views and likes.
with cp as (
    select c.handle, p.video_id, p.views, p.likes, p.tags
    from raw_posts p join raw_creators c on p.channel_id = c.channel_id
    where p.published_at is not null
), per_post as (
    select distinct video_id, handle, views, likes, lower(trim(t, ' ')) as tag
    from (select video_id, handle, views, likes, unnest(tags) as t from cp)
    where t is not null
)
select tag, count(*) as posts, count(distinct handle) as creators,
       avg(views) as avg_views, avg(likes) as avg_likes
from per_post group by tag
