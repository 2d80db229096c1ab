-- Stored posts published on or after 2026-01-01 UTC.
select * from raw_posts where published_at >= timestamp '2026-01-01 00:00:00'
