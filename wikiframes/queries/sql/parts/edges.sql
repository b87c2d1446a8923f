${page_links},
edges AS (
    SELECT DISTINCT l.lang, l.wiki_title AS source, l.id AS target
    FROM page_links l JOIN pages p ON p.lang = l.lang AND p.wiki_title = l.id
    WHERE l.wiki_title != l.id
),
in_degrees AS (
    SELECT p.lang, p.wiki_title, count(e.source) AS in_degree
    FROM pages p LEFT JOIN edges e ON e.lang = p.lang AND e.target = p.wiki_title
    GROUP BY ALL
)
