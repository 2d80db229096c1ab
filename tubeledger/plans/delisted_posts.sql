-- Stored posts that their channel's completely read uploads playlist no longer lists.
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
    select o.playlist_id, o.page_token, o.page_no, unnest(generate_series(0, json_array_length(body, '$.items')::bigint - 1)) as item_pos, body
    from ordered o where page_no is not null
), listed as (
    select distinct playlist_id, json_extract_string(body, '$.items[' || item_pos || '].snippet.resourceId.videoId') as video_id
    from items
), whole as (
    select distinct playlist_id from ordered where page_no is not null and next_token is null and json_valid(body)
), checked as (
    select request_key as channel_id, json_extract_string(body, '$.items[0].contentDetails.relatedPlaylists.uploads') as playlist_id
    from eff where endpoint = 'channels.contentDetails'
)
select p.video_id, p.channel_id, p.title, p.published_at
from raw_posts p join checked c on p.channel_id = c.channel_id
where c.playlist_id in (select playlist_id from whole)
  and not exists (select 1 from listed l where l.playlist_id = c.playlist_id and l.video_id = p.video_id)
