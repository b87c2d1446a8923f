WITH ${pages}, ${page_links},
wanted AS (
    SELECT l.lang, l.id, count(*) AS mentions, count(DISTINCT l.article_id) AS linking_pages
    FROM page_links l ANTI JOIN pages p ON p.lang = l.lang AND p.wiki_title = l.id
    WHERE l.id != ''
    GROUP BY ALL
)
SELECT w.*, min(p.wiki_title) AS case_match
FROM wanted w LEFT JOIN pages p ON p.lang = w.lang AND lower(p.wiki_title) = lower(w.id)
GROUP BY ALL
