-- Posts that enter, leave or move within their creator's top three by views after merging all landed records.
with rec as (
    select video_id,
           arg_min({'channel_id': channel_id, 'title': title,
                    'published_at': cast(replace(published_at, 'Z', '') as timestamp)}, (run_date, seq)) as f,
           arg_max({'views': views, 'likes': likes, 'tags': tags}, (run_date, seq)) as l
    from post_updates group by video_id
), merged as (
    select coalesce(p.video_id, r.video_id) as video_id,
           case when p.video_id is not null then p.channel_id else r.f.channel_id end as channel_id,
           case when p.video_id is not null then p.title else r.f.title end as title,
           case when p.video_id is not null then p.published_at else r.f.published_at end as published_at,
           case when r.video_id is null then p.views else coalesce(r.l.views, 0) end as views,
           case when r.video_id is null then p.likes when r.l.views is null then 0 else coalesce(r.l.likes, 0) end as likes,
           case when r.video_id is null then p.tags when r.l.views is null then []::varchar[]
                else coalesce(r.l.tags, []::varchar[]) end as tags
    from raw_posts p full join rec r on p.video_id = r.video_id
), old as (
    select c.handle, p.video_id, rank() over (partition by c.handle order by p.views desc nulls first) as rank
    from raw_posts p join raw_creators c on p.channel_id = c.channel_id where p.published_at is not null
    qualify rank <= 3
), new as (
    select c.handle, p.video_id, rank() over (partition by c.handle order by p.views desc nulls first) as rank
    from merged p join raw_creators c on p.channel_id = c.channel_id where p.published_at is not null
    qualify rank <= 3
), ranks as (
    select coalesce(o.handle, n.handle) as handle, coalesce(o.video_id, n.video_id) as video_id,
           o.rank as old_rank, n.rank as new_rank
    from old o full join new n on o.video_id = n.video_id
    where o.rank is distinct from n.rank
)
select r.handle, r.video_id, m.title, cast(r.old_rank as integer) as old_rank, cast(r.new_rank as integer) as new_rank,
       p.views as old_views, m.views as new_views
from ranks r join merged m on m.video_id = r.video_id left join raw_posts p on p.video_id = r.video_id
