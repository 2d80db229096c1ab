-- Channel id, title and description per effective handle lookup.
with eff as (
    select endpoint, request_key, page_token,
           arg_max(response_id, (fetched_at, response_id)) as response_id,
           arg_max(body, (fetched_at, response_id)) as body
    from api_responses where status = 200 group by all
)
select request_key as handle, json_extract_string(body, '$.items[0].id') as channel_id,
       json_extract_string(body, '$.items[0].snippet.title') as channel_title,
       case when json_extract(body, '$.items[0]') is not null
            then coalesce(json_extract_string(body, '$.items[0].snippet.description'), '') end as description
from eff where endpoint = 'channels.forHandle'
