WITH ${pages}
SELECT p.lang, p.wiki_title, p.redirect,
       CASE WHEN t.article_id = p.article_id THEN 'self'
            WHEN t.article_id IS NULL THEN 'broken'
            WHEN t.redirect IS NOT NULL THEN 'double'
            WHEN t.ns != p.ns THEN 'cross_namespace' END AS problem,
       if(problem = 'double', t.redirect, NULL) AS next_redirect
FROM pages p LEFT JOIN pages t ON t.lang = p.lang AND t.wiki_title = p.redirect
WHERE p.redirect IS NOT NULL AND problem IS NOT NULL
