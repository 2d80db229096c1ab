-- Normalised tag occurrences per channel over each video's latest landed record.
with l as (
    select video_id, arg_max_null(channel_id, (run_date, seq)) as channel_id,
           arg_max_null(tags, (run_date, seq)) as tags
    from post_updates group by video_id
), occ as (select channel_id, unnest(tags) as raw from l)
select channel_id, lower(trim(raw, ' ')) as tag, count(*) as total from occ where raw is not null group by all
