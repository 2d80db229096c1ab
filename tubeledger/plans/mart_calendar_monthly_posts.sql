-- Posts per creator and calendar month, every creator and month from first to last post.
with cp as (
    select c.handle, p.published_at
    from raw_posts p join raw_creators c on p.channel_id = c.channel_id
    where p.published_at is not null
), counts as (
    select handle, strftime(published_at, '%Y/%m') as year_month, count(*) as n from cp group by all
), months as (
    select strftime(m, '%Y/%m') as year_month
    from (select unnest(generate_series(date_trunc('month', min(published_at)),
                                        date_trunc('month', max(published_at)),
                                        interval 1 month)) as m from cp)
)
select c.handle, m.year_month, coalesce(n.n, 0)::bigint as publicacoes
from raw_creators c cross join months m
left join counts n on n.handle = c.handle and n.year_month = m.year_month
