-- Kept playlist videos in statistics batches of at most fifty ids.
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
), items as (
    select o.playlist_id, o.page_no, unnest(generate_series(0, json_array_length(body, '$.items')::bigint - 1)) as item_pos, body
    from ordered o where page_no is not null
), kept as (
    select playlist_id, page_no, item_pos,
           json_extract_string(body, '$.items[' || item_pos || '].snippet.resourceId.videoId') as video_id
    from items
    where json_extract_string(body, '$.items[' || item_pos || '].snippet.publishedAt') >= '2026-01-01T00:00:00Z'
), numbered as (
    select *, row_number() over (partition by playlist_id order by page_no, item_pos) - 1 as i from kept
)
select playlist_id, cast(i // 50 as integer) as batch_no, list(video_id order by i) as ids, cast(count(*) as integer) as n
from numbered group by all
