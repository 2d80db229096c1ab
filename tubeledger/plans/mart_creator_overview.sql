-- One row per creator: top post, top tag, posts in the latest month and total views.
with cp as (
    select c.handle, p.video_id, p.title, p.views, p.tags, strftime(p.published_at, '%Y/%m') as month
    from raw_posts p join raw_creators c on p.channel_id = c.channel_id where p.published_at is not null
), top_post as (
    select * from cp qualify row_number() over (partition by handle order by views desc nulls first, video_id) = 1
), tags as (
    select handle, tag, count(*) as total from (select handle, lower(trim(unnest(tags), ' ')) as tag from cp) group by all
), top_tag as (
    select * from tags qualify row_number() over (partition by handle order by total desc, tag nulls last) = 1
)
select c.handle,
       cast(coalesce((select sum(views) from cp where cp.handle = c.handle), 0) as bigint) as total_views,
       (select max(month) from cp) as latest_month,
       (select count(*) from cp where cp.handle = c.handle and month = (select max(month) from cp)) as latest_month_posts,
       p.video_id as top_video_id, p.title as top_title, p.views as top_views, t.tag as top_tag, t.total as top_tag_total
from raw_creators c left join top_post p on p.handle = c.handle left join top_tag t on t.handle = c.handle
