memberships AS (
    SELECT DISTINCT article_id, lang, wiki_title, page_type, ns, link.id AS category
    FROM (SELECT article_id, lang, wiki_title, page_type, ns, unnest(categories) AS link FROM pages)
    WHERE link.id != ''
)
