-- Posts with at least ten times the median views of their creator's twenty posts before them.
with ranked as (
    select c.handle, p.video_id, p.title, p.published_at, p.views,
           median(p.views) over (partition by c.handle order by p.published_at, p.video_id
                                 rows between 20 preceding and 1 preceding) as usual_views
    from raw_posts p join raw_creators c on p.channel_id = c.channel_id
    where p.published_at is not null and p.views is not null
)
select handle, video_id, title, published_at, views, usual_views, views / usual_views as ratio
from ranked where usual_views > 0 and views >= 10 * usual_views
