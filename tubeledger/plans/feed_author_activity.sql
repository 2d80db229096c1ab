-- Per feed author: posts, first and last post, summed metrics.
select yt_user, count(*) as posts,
       min(make_timestamp(published_at * 1000000)) as first_published,
       max(make_timestamp(published_at * 1000000)) as last_published,
       coalesce(sum(views), 0)::bigint as views, coalesce(sum(likes), 0)::bigint as likes
from post_feed group by yt_user
