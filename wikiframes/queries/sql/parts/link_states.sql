texts AS (
    SELECT DISTINCT page_id, lang, saved_at, rev_id, if(change_kind = 'delete', '', text) AS text
    FROM page_revisions
    WHERE page_revisions.text IS NOT NULL OR change_kind = 'delete'
    UNION ALL
    SELECT page_id, lang, NULL, NULL, text FROM wiki_pages
),
link_states AS (
    SELECT * EXCLUDE (text), ${text_targets} AS targets
    FROM texts
)
