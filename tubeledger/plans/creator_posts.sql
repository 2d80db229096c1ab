-- Dated posts joined with their creator's handle and channel title.
select c.handle, c.title as channel_title, p.video_id, p.title, p.published_at,
       strftime(p.published_at, '%Y/%m') as year_month, p.views, p.likes, p.tags
from raw_posts p
join raw_creators c on p.channel_id = c.channel_id
where p.published_at is not null
