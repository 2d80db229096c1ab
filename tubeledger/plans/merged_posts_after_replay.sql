-- Raw posts after merging every landed record; loaded_at is left out of the comparison.
with rec as (
    select video_id,
           arg_min({'channel_id': channel_id, 'title': title,
                    'published_at': cast(replace(published_at, 'Z', '') as timestamp)}, (run_date, seq)) as f,
           arg_max({'views': views, 'likes': likes, 'tags': tags}, (run_date, seq)) as l
    from post_updates group by video_id
)
select coalesce(p.video_id, r.video_id) as video_id,
       case when p.video_id is not null then p.channel_id else r.f.channel_id end as channel_id,
       case when p.video_id is not null then p.title else r.f.title end as title,
       case when p.video_id is not null then p.published_at else r.f.published_at end as published_at,
       case when r.video_id is null then p.views else coalesce(r.l.views, 0) end as views,
       case when r.video_id is null then p.likes when r.l.views is null then 0 else coalesce(r.l.likes, 0) end as likes,
       case when r.video_id is null then p.tags when r.l.views is null then []::varchar[]
            else coalesce(r.l.tags, []::varchar[]) end as tags
from raw_posts p full join rec r on p.video_id = r.video_id
