WITH ${pages}, ${page_links},
members AS (
    SELECT *, count(*) OVER (PARTITION BY lang, wiki_title) AS size
    FROM (SELECT DISTINCT lang, wiki_title, id FROM page_links WHERE page_type = 'Article' AND id != '')
    QUALIFY size >= 5
)
SELECT lang, a.wiki_title AS title_a, b.wiki_title AS title_b, count(*)::INTEGER AS shared,
       count(*) / (a.size + b.size - count(*)) AS jaccard
FROM members a JOIN members b USING (lang, id)
WHERE a.wiki_title < b.wiki_title
GROUP BY lang, a.wiki_title, b.wiki_title, a.size, b.size
HAVING jaccard >= 0.5
