-- Occurrences of each normalised tag per creator.
with cp as (
    select c.handle, c.title as channel_title, p.video_id, p.title, p.published_at,
           strftime(p.published_at, '%Y/%m') as year_month, p.views, p.likes, p.tags
    from raw_posts p join raw_creators c on p.channel_id = c.channel_id
    where p.published_at is not null
), occ as (select handle, unnest(tags) as raw from cp)
select handle, lower(trim(raw, ' ')) as tag, count(*)::bigint as total
from occ where raw is not null group by all
