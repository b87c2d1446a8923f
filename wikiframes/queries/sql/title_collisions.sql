WITH ${pages}
SELECT lang, lower(wiki_title) AS folded, count(*)::INTEGER AS pages, list(wiki_title ORDER BY wiki_title) AS titles,
       count(DISTINCT coalesce(redirect, wiki_title)) > 1 AS conflicting
FROM pages
GROUP BY lang, folded
HAVING count(*) > 1
