WITH RECURSIVE ${pages},
walks(lang, wiki_title, target, visited) AS (
    SELECT lang, wiki_title, redirect, [wiki_title] FROM pages WHERE redirect IS NOT NULL
    UNION ALL
    SELECT w.lang, w.wiki_title, p.redirect, list_append(w.visited, p.wiki_title)
    FROM walks w JOIN pages p ON p.lang = w.lang AND p.wiki_title = w.target
    WHERE p.redirect IS NOT NULL AND NOT list_contains(w.visited, w.target)
)
SELECT w.lang, w.wiki_title,
       CASE WHEN p.article_id IS NULL THEN 'broken' WHEN p.redirect IS NULL THEN 'resolved' ELSE 'loop' END AS status,
       if(status = 'loop', NULL, w.target) AS final_title,
       if(status = 'loop', NULL, len(w.visited))::INTEGER AS hops
FROM walks w LEFT JOIN pages p ON p.lang = w.lang AND p.wiki_title = w.target
QUALIFY len(w.visited) = max(len(w.visited)) OVER (PARTITION BY w.lang, w.wiki_title)
