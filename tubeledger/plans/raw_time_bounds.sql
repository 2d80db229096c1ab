-- Publishing-time bounds and dated/undated counts of warehouse and feed posts.
select 'raw_posts' as source, min(published_at) as min_published, max(published_at) as max_published,
       count(published_at) as dated, count(*) filter (where published_at is null) as undated
from raw_posts
union all
select 'post_feed', min(make_timestamp(published_at * 1000000)), max(make_timestamp(published_at * 1000000)),
       count(published_at), count(*) filter (where published_at is null)
from post_feed
