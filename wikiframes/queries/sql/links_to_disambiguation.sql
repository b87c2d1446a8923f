WITH ${pages}, ${page_links}
SELECT l.article_id, l.paragraph_no, l.link_no, l.anchor,
       reached.wiki_title AS disambiguation, named.redirect IS NOT NULL AS via_redirect
FROM page_links l
JOIN pages named ON named.lang = l.lang AND named.wiki_title = l.id
JOIN pages reached ON reached.lang = l.lang AND reached.wiki_title = coalesce(named.redirect, l.id)
WHERE l.page_type = 'Article' AND reached.page_type = 'Disambiguation'
