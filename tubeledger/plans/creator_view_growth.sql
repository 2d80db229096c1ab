-- Per creator and run date: videos measured on consecutive runs and their summed view gain.
with last as (
    select video_id, run_date, arg_max_null(views, seq) as views, arg_max_null(channel_id, seq) as channel_id
    from post_updates group by all
), runs as (
    select run_date, lag(run_date) over (order by run_date) as prev_run
    from (select distinct run_date from post_updates)
), growth as (
    select c.channel_id, c.run_date, c.views - p.views as gain
    from last c join runs r on c.run_date = r.run_date
    join last p on p.video_id = c.video_id and p.run_date = r.prev_run
    where c.views is not null and p.views is not null
)
select k.handle, g.run_date, count(*) as videos, sum(g.gain)::bigint as views_gain
from growth g join raw_creators k on g.channel_id = k.channel_id
group by all
