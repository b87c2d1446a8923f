WITH ${revisions},
matched AS (
    SELECT *, lag(rev_id) OVER (PARTITION BY page_id, text ORDER BY revision_no) AS restored_rev_id
    FROM revisions
    WHERE text IS NOT NULL
)
SELECT m.rev_id, m.page_id, m.restored_rev_id, m.revision_no - r.revision_no - 1 AS undone,
       (epoch_us(m.saved_at) - epoch_us(r.next_saved_at)) // 1000000 AS seconds_live
FROM matched m JOIN revisions r ON r.rev_id = m.restored_rev_id
WHERE undone > 0
