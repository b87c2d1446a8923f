WITH latest AS (
    SELECT * FROM page_revisions
    WHERE saved_at < TIMESTAMPTZ '2025-03-16 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY saved_at DESC, rev_id DESC) = 1
),
later AS (
    SELECT page_id, title, ns, text FROM latest WHERE change_kind != 'delete'
    UNION ALL
    SELECT page_id, title, ns, text FROM wiki_pages ANTI JOIN latest USING (page_id)
)
SELECT page_id,
       CASE WHEN a.title IS NULL THEN 'added' WHEN b.title IS NULL THEN 'removed' ELSE 'changed' END AS difference,
       a.title AS old_title, b.title AS new_title,
       length(a.text)::INTEGER AS old_length, length(b.text)::INTEGER AS new_length
FROM wiki_pages a FULL JOIN later b USING (page_id)
WHERE (a.title, a.ns, a.text) IS DISTINCT FROM (b.title, b.ns, b.text)
