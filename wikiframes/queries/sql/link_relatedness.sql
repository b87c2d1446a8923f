WITH ${pages}, ${edges},
pairs AS (SELECT DISTINCT lang, least(source, target) AS title_a, greatest(source, target) AS title_b FROM edges),
cocited AS (
    SELECT lang, a.target AS title_a, b.target AS title_b, count(*) AS citers
    FROM edges a JOIN edges b USING (lang, source)
    GROUP BY ALL
),
editions AS (SELECT lang, count(*) AS size FROM pages GROUP BY lang)
SELECT p.lang, title_a, title_b, a.in_degree AS in_a, b.in_degree AS in_b, coalesce(citers, 0) AS shared,
       CASE WHEN citers > 0 THEN ln(greatest(in_a, in_b) / citers) / ln(size / least(in_a, in_b)) END AS distance
FROM pairs p
JOIN editions USING (lang)
LEFT JOIN cocited USING (lang, title_a, title_b)
JOIN in_degrees a ON a.lang = p.lang AND a.wiki_title = title_a
JOIN in_degrees b ON b.lang = p.lang AND b.wiki_title = title_b
