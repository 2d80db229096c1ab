-- Dated raw posts with their publishing month.
select video_id, channel_id, title, published_at, views, likes, tags,
       strftime(published_at, '%Y/%m') as year_month, loaded_at
from raw_posts where published_at is not null
