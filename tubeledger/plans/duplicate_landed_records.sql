-- Videos landed more than once within one run.
select run_date, video_id, count(*) as copies from post_updates group by all having count(*) > 1
