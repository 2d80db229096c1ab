-- Raw creators with the channel title renamed.
select channel_id, handle, title as channel_title, loaded_at from raw_creators
