-- Listed pages whose latest response gives no page text, with the reason.
with latest as (
    select wiki_page, arg_max(status, fetched_at) as status, arg_max(body, fetched_at) as body
    from wiki_responses group by wiki_page
), names as (select distinct wiki_page from wiki_pages where wiki_page is not null),
classified as (
    select n.wiki_page,
           case when l.wiki_page is null then 'no_fetch'
                when l.status <> 200 then 'http_error'
                when json_valid(l.body) and json_extract_string(l.body, '/parse/text/*') is not null then null
                when json_valid(l.body) and json_type(l.body) = 'OBJECT' and json_exists(l.body, '$.error') then 'error_body'
                else 'malformed' end as reason
    from names n left join latest l on n.wiki_page = l.wiki_page
)
select wiki_page, reason from classified where reason is not null
