-- The ten creators with the most total views, ties included.
with cp as (
    select c.handle, c.title as channel_title, p.video_id, p.title, p.published_at,
           strftime(p.published_at, '%Y/%m') as year_month, p.views, p.likes, p.tags
    from raw_posts p join raw_creators c on p.channel_id = c.channel_id
    where p.published_at is not null
), t as (
    select handle, count(*)::bigint as posts, coalesce(sum(views), 0)::bigint as total_views from cp group by handle
), r as (select *, rank() over (order by total_views desc) as rank from t)
select handle, posts, total_views, cast(rank as integer) as rank from r where rank <= 10
