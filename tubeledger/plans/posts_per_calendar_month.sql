-- Monthly counts for every resolved user row and calendar month, zeros filled.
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
), counts as (
    select u.user_id, strftime(f.published_at, '%Y/%m') as mes, count(*) as n
    from feed f join users u on f.yt_user = u.user_id
    where f.published_at is not null group by all
), months as (
    select strftime(m, '%Y/%m') as mes
    from (select unnest(generate_series(date_trunc('month', min(published_at)),
                                        date_trunc('month', max(published_at)),
                                        interval 1 month)) as m from feed)
)
select u.user_id, m.mes, coalesce(c.n, 0)::bigint as publicacoes
from users u cross join months m
left join counts c on c.user_id = u.user_id and c.mes = m.mes
where u.user_id is not null
