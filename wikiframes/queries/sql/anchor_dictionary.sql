WITH ${pages}, ${page_links},
senses AS (
    SELECT l.lang, l.anchor, coalesce(p.redirect, l.id) AS target,
           count(*) AS mentions, count(DISTINCT l.article_id) AS pages
    FROM page_links l LEFT JOIN pages p ON p.lang = l.lang AND p.wiki_title = l.id
    WHERE l.page_type = 'Article' AND l.anchor != '' AND l.id != ''
    GROUP BY ALL
)
SELECT *, mentions / sum(mentions) OVER (PARTITION BY lang, anchor) AS commonness FROM senses
