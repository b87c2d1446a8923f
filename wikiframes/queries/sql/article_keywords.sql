WITH ${pages}, ${article_words},
editions AS (SELECT lang, count(*) AS size FROM articles GROUP BY lang),
scored AS (
    SELECT article_id, word, count(*) * ln(size / count(*) OVER (PARTITION BY lang, word)) AS score
    FROM article_words JOIN editions USING (lang)
    GROUP BY lang, size, article_id, word
)
SELECT article_id, row_number() OVER (PARTITION BY article_id ORDER BY round(score, 9) DESC, word)::INTEGER AS place,
       word, score
FROM scored
QUALIFY place <= 5
