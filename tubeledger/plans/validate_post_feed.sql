-- Rejected feed lines with their reason: no_author, no_date, then duplicate copies.
with g as (
    select yt_user, title, published_at, likes, views, tags, count(*) as n
    from post_feed group by all
), r as (
    select *, case when yt_user is null or regexp_full_match(yt_user, '\s*') then 'no_author'
                   when published_at is null then 'no_date' end as reason
    from g
), c as (
    select yt_user, title, published_at, likes, views, tags, coalesce(reason, 'duplicate') as reason,
           case when reason is null then n - 1 else n end as copies
    from r
)
select yt_user, title, published_at, likes, views, tags, reason
from c, generate_series(1, copies) s(i) where copies > 0
