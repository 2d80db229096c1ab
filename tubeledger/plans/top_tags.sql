-- Per user, the three most used tags over all posts, ties kept.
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
), occ as (
    select u.user_id, lower(trim(unnest(f.tags), ' ')) as tag
    from feed f join users u on f.yt_user = u.user_id
), counts as (select user_id, tag, count(*)::bigint as qtd from occ group by all),
ranked as (select *, rank() over (partition by user_id order by qtd desc) as rank from counts)
select user_id, tag, qtd, cast(rank as integer) as rank from ranked where rank <= 3
