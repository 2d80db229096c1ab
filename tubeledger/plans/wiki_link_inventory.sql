-- Every channel link in each page's latest parsed text, in page order.
with ok as (
    select wiki_page, fetched_at,
           case when json_valid(body) then json_extract_string(body, '/parse/text/*') end as html
    from wiki_responses where status = 200
), latest as (
    select wiki_page, arg_max(html, fetched_at) as html from ok where html is not null group by wiki_page
), m as (
    select wiki_page,
           regexp_extract_all(html, 'youtube\.com/(@|user/|channel/|c/)([\p{L}\p{N}_.\-]+)', 1) as k,
           regexp_extract_all(html, 'youtube\.com/(@|user/|channel/|c/)([\p{L}\p{N}_.\-]+)', 2) as t
    from latest
), pos as (select wiki_page, k, t, unnest(generate_series(1, len(k))) as i from m where len(k) > 0)
select wiki_page, cast(i as integer) as position,
       case k[i] when '@' then 'at' when 'user/' then 'user' when 'channel/' then 'channel' else 'c' end as kind,
       t[i] as target
from pos
