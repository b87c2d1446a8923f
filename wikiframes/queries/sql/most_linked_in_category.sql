WITH ${pages}, ${edges}, ${memberships}
SELECT lang, category,
       row_number() OVER (PARTITION BY lang, category ORDER BY in_degree DESC, wiki_title)::INTEGER AS place,
       wiki_title, in_degree
FROM memberships JOIN in_degrees USING (lang, wiki_title)
WHERE page_type = 'Article'
QUALIFY place <= 5
