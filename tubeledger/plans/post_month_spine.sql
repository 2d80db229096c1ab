-- Every calendar month from the first to the last dated raw post.
select strftime(m, '%Y/%m') as year_month
from (select unnest(generate_series(date_trunc('month', min(published_at)),
                                    date_trunc('month', max(published_at)),
                                    interval 1 month)) as m
      from raw_posts) s
where m is not null
