WITH ${pages}, ${edges},
joined AS (SELECT lang, source, target FROM edges UNION SELECT lang, target, source FROM edges),
degrees AS (SELECT lang, source AS wiki_title, count(*) AS degree FROM joined GROUP BY ALL),
closed AS (
    SELECT a.lang, a.source AS wiki_title, count(*) AS found
    FROM joined a
    JOIN joined b ON b.lang = a.lang AND b.source = a.source AND a.target < b.target
    JOIN joined c ON c.lang = a.lang AND c.source = a.target AND c.target = b.target
    GROUP BY ALL
)
SELECT lang, wiki_title, coalesce(degree, 0) AS neighbours, coalesce(found, 0) AS triangles,
       if(neighbours < 2, 0, 2 * triangles / (neighbours * (neighbours - 1))) AS clustering
FROM pages LEFT JOIN degrees USING (lang, wiki_title) LEFT JOIN closed USING (lang, wiki_title)
