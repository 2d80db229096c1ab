-- Chain position of each effective playlist page.
with recursive eff as (
    select endpoint, request_key, page_token,
           arg_max(response_id, (fetched_at, response_id)) as response_id,
           arg_max(body, (fetched_at, response_id)) as body
    from api_responses where status = 200 group by all
), pages as (
    select request_key as playlist_id, page_token, response_id, body,
           json_extract_string(body, '$.nextPageToken') as next_token
    from eff where endpoint = 'playlistItems'
), chain as (
    select playlist_id, page_token, next_token, 0 as page_no from pages where page_token is null
    union all
    select p.playlist_id, p.page_token, p.next_token, c.page_no + 1
    from chain c join pages p on p.playlist_id = c.playlist_id and p.page_token = c.next_token
), ordered as (
    select p.*, c.page_no from pages p
    left join chain c on c.playlist_id = p.playlist_id and c.page_token is not distinct from p.page_token
)
select playlist_id, page_token, response_id, cast(page_no as integer) as page_no, next_token is null as is_last from ordered
