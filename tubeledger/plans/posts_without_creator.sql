-- Channels with posts but no creator row.
select channel_id, count(*)::bigint as posts from raw_posts p
where not exists (select 1 from raw_creators c where c.channel_id = p.channel_id)
group by channel_id
