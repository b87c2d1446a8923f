WITH ${pages}, ${memberships},
named AS (
    SELECT lang, category FROM memberships
    UNION
    SELECT lang, wiki_title FROM pages WHERE ns = 14
)
SELECT n.lang, n.category,
       count(m.article_id) AS members,
       count(*) FILTER (m.page_type = 'Article') AS articles,
       count(*) FILTER (m.ns = 14) AS subcategories,
       count(p.article_id) > 0 AS has_page
FROM named n
LEFT JOIN memberships m ON m.lang = n.lang AND m.category = n.category
LEFT JOIN pages p ON p.lang = n.lang AND p.wiki_title = n.category AND p.ns = 14
GROUP BY n.lang, n.category
