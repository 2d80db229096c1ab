-- The page list, unchanged.
select wiki_page from wiki_pages
