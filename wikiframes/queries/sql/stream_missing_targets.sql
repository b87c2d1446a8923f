WITH links AS (
    SELECT DISTINCT rev_id, lang, saved_at, unnest(${text_targets}) AS id
    FROM page_revisions
)
SELECT l.lang, l.id, count(*) AS revisions, min(saved_at) AS first_seen, max(saved_at) AS last_seen
FROM links l ANTI JOIN wiki_pages p ON p.lang = l.lang AND replace(p.title, ' ', '_') = l.id
GROUP BY ALL
