-- Views, likes and tags per video of the effective statistics responses.
with eff as (
    select endpoint, request_key, page_token,
           arg_max(response_id, (fetched_at, response_id)) as response_id,
           arg_max(body, (fetched_at, response_id)) as body
    from api_responses where status = 200 group by all
), items as (
    select fetched_at, response_id, unnest(from_json(body, '{"items": [{"id": "VARCHAR", "statistics": {"viewCount": "VARCHAR", "likeCount": "VARCHAR"}, "snippet": {"tags": ["VARCHAR"]}}]}').items) as it
    from (select e.*, a.fetched_at from eff e join api_responses a using (response_id)) where endpoint = 'videos'
), latest as (select it.id as video_id, arg_max(it, (fetched_at, response_id)) as it from items group by all)
select video_id, cast(coalesce(it.statistics.viewCount, '0') as bigint) as views,
       cast(coalesce(it.statistics.likeCount, '0') as bigint) as likes,
       coalesce(it.snippet.tags, []::varchar[]) as tags
from latest
