revisions AS (
    SELECT *,
           row_number() OVER (PARTITION BY page_id ORDER BY saved_at, rev_id) AS revision_no,
           lead(saved_at) OVER (PARTITION BY page_id ORDER BY saved_at, rev_id) AS next_saved_at
    FROM (SELECT DISTINCT * FROM page_revisions)
)
