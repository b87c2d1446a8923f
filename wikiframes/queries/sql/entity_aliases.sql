WITH ${pages}, ${page_links},
names(lang, wiki_title, alias_name, origin) AS (
    SELECT lang, wiki_title, regexp_replace(title, ' \([^()]*\)$', ''), 'title' FROM pages
    UNION ALL SELECT lang, redirect, title, 'redirect' FROM pages
    UNION ALL SELECT lang, wiki_title, highlights[1], 'highlight' FROM pages
    UNION ALL SELECT lang, id, anchor, 'anchor' FROM page_links WHERE redirect IS NULL
)
SELECT lang, wiki_title, alias_name,
       bool_or(origin = 'title') AS from_title,
       bool_or(origin = 'redirect') AS from_redirect,
       bool_or(origin = 'highlight') AS from_highlight,
       count(*) FILTER (origin = 'anchor') AS anchor_links
FROM names JOIN articles USING (lang, wiki_title)
WHERE alias_name != ''
GROUP BY ALL
