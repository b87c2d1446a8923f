WITH ${link_states},
latest AS (
    SELECT * FROM link_states
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY saved_at DESC NULLS LAST, rev_id DESC) = 1
)
SELECT lang, id, count(*) AS linking_pages FROM (SELECT lang, unnest(targets) AS id FROM latest) GROUP BY ALL
