-- Stored posts whose latest landed title differs from the stored title.
with latest as (
    select video_id, arg_max_null(title, (run_date, seq)) as latest_title from post_updates group by video_id
)
select p.video_id, p.title as stored_title, l.latest_title
from raw_posts p join latest l on p.video_id = l.video_id
where p.title is distinct from l.latest_title
