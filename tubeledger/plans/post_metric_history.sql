-- Every state of each post's metrics and the runs between which it held.
with landed as (
    select video_id, run_date, arg_max({'views': views, 'likes': likes, 'tags': tags}, seq) as l
    from post_updates group by all
), states as (
    select video_id, null::date as run_date, views, likes, tags from raw_posts
    union all
    select video_id, run_date, coalesce(l.views, 0), case when l.views is null then 0 else coalesce(l.likes, 0) end,
           case when l.views is null then []::varchar[] else coalesce(l.tags, []::varchar[]) end
    from landed
), marked as (
    select *, row_number() over runs = 1 or views is distinct from lag(views) over runs
              or likes is distinct from lag(likes) over runs or tags is distinct from lag(tags) over runs as changed
    from states window runs as (partition by video_id order by run_date nulls first)
)
select video_id, run_date as valid_from, lead(run_date) over (partition by video_id order by run_date nulls first) as valid_to,
       views, likes, tags
from marked where changed
