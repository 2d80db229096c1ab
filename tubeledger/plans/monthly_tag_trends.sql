-- Ten most used normalised tags per publishing month, ties included.
with occ as (
    select strftime(published_at, '%Y/%m') as year_month, unnest(tags) as raw
    from raw_posts where published_at is not null
), c as (
    select year_month, lower(trim(raw, ' ')) as tag, count(*)::bigint as total
    from occ where raw is not null group by all
), r as (select *, rank() over (partition by year_month order by total desc) as rank from c)
select year_month, tag, total, cast(rank as integer) as rank from r where rank <= 10
