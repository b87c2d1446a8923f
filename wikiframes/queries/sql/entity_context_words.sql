WITH ${pages}, ${page_links}, ${article_words},
editions AS (SELECT lang, count(*) AS size FROM article_paragraphs GROUP BY lang),
telling AS (
    SELECT lang, word FROM article_words JOIN editions USING (lang)
    GROUP BY lang, word, size
    HAVING 10 * count(DISTINCT (article_id, paragraph_no)) <= size
),
contexts AS (
    SELECT article_id, paragraph_no, id
    FROM (SELECT DISTINCT article_id, paragraph_no, id FROM page_links WHERE id != '')
    JOIN article_paragraphs USING (article_id, paragraph_no)
    QUALIFY count(*) OVER (PARTITION BY lang, id) >= 3
)
SELECT lang, id, row_number() OVER (PARTITION BY lang, id ORDER BY count(*) DESC, word)::INTEGER AS place,
       word, count(*) AS occurrences
FROM contexts JOIN article_words USING (article_id, paragraph_no) JOIN telling USING (lang, word)
GROUP BY lang, id, word
QUALIFY place <= 20
