WITH ${revisions},
numbered AS (
    SELECT *,
           count(*) FILTER (epoch(next_saved_at) - epoch(saved_at) > 1800)
               OVER (PARTITION BY page_id ORDER BY revision_no DESC) AS later_pauses
    FROM revisions
)
SELECT page_id, min(saved_at) AS first_at, max(saved_at) AS last_at, count(*) AS revisions,
       count(DISTINCT editor) AS editors, arg_max(rev_id, revision_no) AS last_rev_id
FROM numbered
GROUP BY page_id, later_pauses
