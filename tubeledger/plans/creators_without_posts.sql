-- Creators without any dated post.
select handle, channel_id from raw_creators c
where not exists (select 1 from raw_posts p where p.channel_id = c.channel_id and p.published_at is not null)
