link_lists AS (
    SELECT article_id, lang, wiki_title, page_type, redirect,
           (generate_subscripts(links, 1) - 1)::INTEGER AS paragraph_no, unnest(links) AS list
    FROM pages
),
page_links AS (
    SELECT * EXCLUDE (link), link.anchor, link.id, link.start, link."end"
    FROM (
        SELECT * EXCLUDE (list), (generate_subscripts(list, 1) - 1)::INTEGER AS link_no, unnest(list) AS link
        FROM link_lists
    )
    WHERE link IS NOT NULL
)
