WITH corrected AS (
    SELECT *,
           CASE WHEN page_type = 'Disambiguation' AND redirect IS NOT NULL AND list_count(flatten(links)) = 1
                THEN 'Redirect'
                WHEN page_type = 'Article' AND contains(paragraphs[1], 'may refer to')
                     AND length(regexp_replace(paragraphs[1], '[\x{10000}-\x{10FFFF}]', '..', 'g')) < 110
                THEN 'Disambiguation'
                ELSE page_type END AS new_type
    FROM wiki_articles
)
SELECT article_id, wiki_title, new_type AS page_type, new_type != corrected.page_type AS changed FROM corrected
