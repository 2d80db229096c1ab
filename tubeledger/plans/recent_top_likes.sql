-- Per user, the top three recent posts by likes, ties kept, NULL last.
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
), anchor as (select max(published_at) as r from feed),
recent as (
    select f.*, (year(a.r) * 12 + month(a.r)) - (year(f.published_at) * 12 + month(f.published_at)) as d,
           day(f.published_at) >= day(a.r)
             or (f.published_at::date = last_day(f.published_at) and a.r::date = last_day(a.r)) as late_day
    from feed f, anchor a where f.published_at is not null
), joined as (
    select u.user_id, r.title, r.likes from recent r join users u on r.yt_user = u.user_id
    where r.d < 6 or (r.d = 6 and r.late_day)
), ranked as (
    select *, rank() over (partition by user_id order by likes desc nulls last) as rank from joined
)
select user_id, title, likes, cast(rank as integer) as rank from ranked where rank <= 3
