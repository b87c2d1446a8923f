WITH ${pages}, ${page_links},
lines AS (
    SELECT article_id, paragraph_no, arg_min(id, link_no) AS candidate
    FROM page_links
    WHERE page_type = 'Disambiguation' AND id != ''
    GROUP BY ALL
),
offered AS (SELECT article_id, candidate, min(paragraph_no) AS paragraph_no FROM lines GROUP BY article_id, candidate)
SELECT p.lang, p.wiki_title, candidate, regexp_replace(p.title, ' \([^()]*\)$', '') AS term, paragraph_no,
       p.paragraphs[paragraph_no + 1] AS description, c.page_type AS candidate_type
FROM offered JOIN pages p USING (article_id) LEFT JOIN pages c ON c.lang = p.lang AND c.wiki_title = candidate
