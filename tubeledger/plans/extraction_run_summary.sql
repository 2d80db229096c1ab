-- Per landed run: records, videos, channels, new videos and records without statistics.
with first_seen as (
    select video_id, min(run_date) as run_date from post_updates u
    where not exists (select 1 from raw_posts p where p.video_id = u.video_id)
    group by video_id
)
select r.run_date, count(*) as records, count(distinct r.video_id) as videos,
       count(distinct r.channel_id) as channels,
       coalesce((select count(*) from first_seen f where f.run_date = r.run_date), 0) as new_videos,
       count(*) filter (where r.views is null) as without_stats
from post_updates r group by r.run_date
