-- Tags used together on posts, and how much more often than chance.
with tags as (
    select distinct video_id, lower(trim(raw, ' ')) as tag
    from (select video_id, unnest(tags) as raw from raw_posts) where raw is not null
), uses as (
    select tag, count(*) as n from tags group by tag
)
select a.tag as tag_a, b.tag as tag_b, count(*) as posts,
       count(*) * (select count(distinct video_id) from tags)::double / (any_value(ua.n)::double * any_value(ub.n)) as lift
from tags a join tags b on a.video_id = b.video_id and a.tag < b.tag
join uses ua on ua.tag = a.tag join uses ub on ub.tag = b.tag
group by all
