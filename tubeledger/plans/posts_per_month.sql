-- Joined posts per user and month, all time.
with latest as (
    select wiki_page, arg_max(body, fetched_at) as body
    from wiki_responses where status = 200 group by wiki_page
), pages as (
    select wiki_page,
           case when json_valid(body) then json_extract_string(body, '/parse/text/*') end as html
    from latest
), users as (
    select coalesce(nullif(regexp_extract(h.html, 'youtube\.com/@([\p{L}\p{N}_.\-]+)', 1), ''),
                    nullif(regexp_extract(h.html, 'youtube\.com/user/([\p{L}\p{N}_.\-]+)', 1), '')) as user_id,
           p.wiki_page
    from wiki_pages p left join pages h on p.wiki_page = h.wiki_page
), feed as (
    select yt_user, title, make_timestamp(published_at * 1000000) as published_at, likes, views, tags
    from post_feed
)
select u.user_id, strftime(f.published_at, '%Y/%m') as mes, count(*)::bigint as publicacoes
from feed f join users u on f.yt_user = u.user_id group by all
