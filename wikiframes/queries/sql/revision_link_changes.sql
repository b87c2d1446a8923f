WITH ${link_states},
compared AS (
    SELECT *, coalesce(lag(targets) OVER (PARTITION BY page_id ORDER BY saved_at NULLS FIRST, rev_id), []) AS earlier
    FROM link_states
)
SELECT rev_id, id, page_id, saved_at, if(list_contains(targets, id), 'added', 'removed') AS difference
FROM (SELECT *, unnest(targets || earlier) AS id FROM compared WHERE rev_id IS NOT NULL)
WHERE list_contains(targets, id) != list_contains(earlier, id)
