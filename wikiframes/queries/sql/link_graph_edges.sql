WITH ${pages}, ${page_links}
SELECT l.lang, l.wiki_title AS source, reached.wiki_title AS target, count(*) AS mentions,
       count(named.redirect) AS via_redirect, min(l.paragraph_no) AS first_paragraph
FROM page_links l
JOIN pages named ON named.lang = l.lang AND named.wiki_title = l.id
JOIN pages reached ON reached.lang = l.lang AND reached.wiki_title = coalesce(named.redirect, l.id)
WHERE l.redirect IS NULL AND reached.redirect IS NULL AND reached.wiki_title != l.wiki_title
GROUP BY ALL
