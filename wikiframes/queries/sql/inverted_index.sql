WITH ${pages}, ${article_words}
SELECT lang, word, article_id, count(*)::INTEGER AS occurrences,
       list_sort(list(DISTINCT paragraph_no)) AS paragraph_nos,
       count(*) OVER (PARTITION BY lang, word) AS word_pages
FROM article_words
GROUP BY lang, word, article_id
