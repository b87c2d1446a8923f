WITH ${pages}, ${page_links},
held AS (
    SELECT *, count(*) OVER (PARTITION BY lang, id) AS holders
    FROM (SELECT DISTINCT lang, article_id, paragraph_no, id FROM page_links WHERE page_type = 'Article' AND id != '')
),
editions AS (SELECT lang, count(DISTINCT (article_id, paragraph_no)) AS size FROM held GROUP BY lang)
SELECT lang, a.id AS id_a, b.id AS id_b, count(*) AS together, count(DISTINCT article_id) AS pages,
       count(*) * size / (a.holders * b.holders) AS lift
FROM held a JOIN held b USING (lang, article_id, paragraph_no) JOIN editions USING (lang)
WHERE a.id < b.id
GROUP BY lang, a.id, b.id, size, a.holders, b.holders
HAVING count(*) >= 2
