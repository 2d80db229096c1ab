-- Landed records that cannot be merged, with the reason.
with r as (
    select seq, video_id,
           case when not regexp_full_match(published_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z')
                     or try_cast(replace(published_at, 'Z', '') as timestamp) is null then 'bad_date'
                when try_cast(replace(published_at, 'Z', '') as timestamp) < timestamp '2026-01-01' then 'before_cutoff'
                when views < 0 or likes < 0 then 'negative_metric' end as reason
    from post_updates
)
select seq, video_id, reason from r where reason is not null
