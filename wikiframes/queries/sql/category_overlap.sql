WITH ${pages}, ${memberships},
filed AS (SELECT *, count(*) OVER (PARTITION BY lang, category) AS size FROM memberships WHERE page_type = 'Article')
SELECT a.lang, a.category AS category_a, b.category AS category_b, count(*) AS shared,
       a.size AS size_a, b.size AS size_b, count(*) / (a.size + b.size - count(*)) AS jaccard
FROM filed a JOIN filed b ON a.article_id = b.article_id AND a.category < b.category
GROUP BY a.lang, a.category, b.category, a.size, b.size
HAVING count(*) >= 2
