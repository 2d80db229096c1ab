-- View gain per video between consecutive run dates.
with last as (
    select video_id, run_date, arg_max_null(views, seq) as views from post_updates group by all
), runs as (
    select run_date, lag(run_date) over (order by run_date) as prev_run
    from (select distinct run_date from post_updates)
)
select c.video_id, c.run_date, p.views as prev_views, c.views, c.views - p.views as views_gain
from last c join runs r on c.run_date = r.run_date
join last p on p.video_id = c.video_id and p.run_date = r.prev_run
where c.views is not null and p.views is not null
