WITH ${pages}
SELECT coalesce(p.lang, '(all)') AS lang,
       coalesce(p.page_type, '(all)') AS page_type,
       count(*) AS pages,
       coalesce(sum(list_count(p.paragraphs)), 0)::BIGINT AS paragraphs,
       coalesce(sum(list_sum(list_transform(p.paragraphs, lambda text: length(text)))), 0)::BIGINT AS characters,
       coalesce(sum(list_count(flatten(p.links))), 0)::BIGINT AS links,
       coalesce(sum(list_count(p.categories)), 0)::BIGINT AS categories,
       coalesce(sum(list_count(p.external_links)), 0)::BIGINT AS external_links,
       count(*) FILTER (coalesce(list_count(p.categories), 0) = 0) AS uncategorized,
       avg(coalesce(list_count(flatten(p.links)), 0)) AS links_per_page
FROM pages p
GROUP BY ROLLUP (p.lang, p.page_type)
