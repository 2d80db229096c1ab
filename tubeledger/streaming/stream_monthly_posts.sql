-- Distinct landed videos per channel and month of the video's first record.
with f as (
    select video_id, arg_min_null(channel_id, (run_date, seq)) as channel_id,
           arg_min_null(published_at, (run_date, seq)) as published_at
    from post_updates group by video_id
)
select channel_id, strftime(cast(replace(published_at, 'Z', '') as timestamp), '%Y/%m') as year_month,
       count(*) as videos
from f group by all
