WITH ${pages}, ${article_words},
terms AS (
    SELECT search_text, unnest(split(lower(search_text), ' ')) AS word
    FROM (VALUES ('river valley'), ('comet orbit crater'), ('the railway station'), ('Orvanthia treaty')) s(search_text)
),
lengths AS (
    SELECT article_id, count(word) AS size, count(*) OVER edition AS n, avg(count(word)) OVER edition AS mean
    FROM articles LEFT JOIN article_words USING (article_id, lang)
    GROUP BY article_id, lang
    WINDOW edition AS (PARTITION BY lang)
),
counts AS (
    SELECT article_id, lang, wiki_title, word, count(*) AS tf, count(*) OVER (PARTITION BY lang, word) AS df
    FROM article_words
    GROUP BY article_id, lang, wiki_title, word
),
scored AS (
    SELECT lang, search_text, wiki_title,
           sum(ln(1 + (n - df + 0.5) / (df + 0.5)) * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * size / mean))) AS score
    FROM counts JOIN terms USING (word) JOIN lengths USING (article_id)
    GROUP BY ALL
)
SELECT lang, search_text,
       row_number() OVER (PARTITION BY lang, search_text ORDER BY round(score, 9) DESC, wiki_title)::INTEGER AS place,
       wiki_title, score
FROM scored
QUALIFY place <= 10
