-- Uploads playlist per effective channel-details lookup.
with eff as (
    select endpoint, request_key, page_token,
           arg_max(response_id, (fetched_at, response_id)) as response_id,
           arg_max(body, (fetched_at, response_id)) as body
    from api_responses where status = 200 group by all
)
select request_key as channel_id,
       json_extract_string(body, '$.items[0].contentDetails.relatedPlaylists.uploads') as uploads_playlist
from eff where endpoint = 'channels.contentDetails'
