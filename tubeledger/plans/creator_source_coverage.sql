-- For every known handle, its rows in each source.
with latest as (
    select wiki_page, arg_max(body, fetched_at) as body from wiki_responses where status = 200 group by wiki_page
), users as (
    select coalesce(nullif(regexp_extract(html, 'youtube\.com/@([\p{L}\p{N}_.\-]+)', 1), ''),
                    nullif(regexp_extract(html, 'youtube\.com/user/([\p{L}\p{N}_.\-]+)', 1), '')) as handle
    from wiki_pages p left join (
        select wiki_page, case when json_valid(body) then json_extract_string(body, '/parse/text/*') end as html from latest
    ) l on p.wiki_page = l.wiki_page
), seeds as (
    select regexp_replace(handle, '^@+', '') as handle, active from creator_seed
), names as (
    select handle from seeds union select handle from raw_creators union select handle from users union select yt_user from post_feed
)
select n.handle,
       (select count(*) from seeds s where s.handle = n.handle) as seed_rows,
       (select count(*) from seeds s where s.handle = n.handle and s.active) as active_seed_rows,
       exists (select 1 from raw_creators c where c.handle = n.handle) as in_creators,
       (select count(*) from raw_creators c join raw_posts p on p.channel_id = c.channel_id where c.handle = n.handle) as stored_posts,
       (select count(*) from users u where u.handle = n.handle) as wiki_pages,
       (select count(*) from post_feed f where f.yt_user = n.handle) as feed_posts
from names n where n.handle is not null
