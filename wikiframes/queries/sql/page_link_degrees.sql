WITH ${pages}, ${edges}
SELECT p.lang, p.wiki_title, d.in_degree, count(e.target) AS out_degree, count(back.source) AS mutual,
       p.page_type = 'Article' AND d.in_degree = 0 AS orphan,
       p.page_type = 'Article' AND count(e.target) = 0 AS dead_end
FROM pages p
JOIN in_degrees d USING (lang, wiki_title)
LEFT JOIN edges e ON e.lang = p.lang AND e.source = p.wiki_title
LEFT JOIN edges back ON back.lang = e.lang AND back.source = e.target AND back.target = e.source
GROUP BY p.lang, p.wiki_title, p.page_type, d.in_degree
