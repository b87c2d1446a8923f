WITH RECURSIVE ${pages}, ${ancestry},
trees AS (
    SELECT DISTINCT * FROM (
        SELECT lang, ancestor AS top, category FROM ancestry
        UNION ALL SELECT lang, wiki_title, wiki_title FROM pages WHERE ns = 14
    )
)
SELECT p.lang, p.wiki_title AS category, count(DISTINCT t.category) - 1 AS descendants,
       count(m.article_id) FILTER (t.category = t.top) AS direct_articles, count(DISTINCT m.article_id) AS total_articles
FROM pages p
JOIN trees t ON t.lang = p.lang AND t.top = p.wiki_title
LEFT JOIN memberships m ON m.lang = t.lang AND m.category = t.category AND m.page_type = 'Article'
WHERE p.ns = 14
GROUP BY p.lang, p.wiki_title
