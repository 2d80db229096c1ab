-- The post feed with epoch seconds as UTC timestamps.
select yt_user, title, make_timestamp(published_at * 1000000) as published_at, likes, views, tags
from post_feed
