-- Per creator and ISO weekday: posts and their average views.
select c.handle, cast(isodow(p.published_at) as integer) as weekday, count(*) as posts,
       avg(p.views) as avg_views
from raw_posts p join raw_creators c on p.channel_id = c.channel_id
where p.published_at is not null
group by all
