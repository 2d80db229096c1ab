-- Each creator's newest dated posts, ties included.
with cp as (
    select c.handle, c.title as channel_title, p.video_id, p.title, p.published_at,
           strftime(p.published_at, '%Y/%m') as year_month, p.views, p.likes, p.tags
    from raw_posts p join raw_creators c on p.channel_id = c.channel_id
    where p.published_at is not null
)
select handle, video_id, title, published_at from cp
where (handle, published_at) in (select handle, max(published_at) from cp group by handle)
