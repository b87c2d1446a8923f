WITH ${pages}, ${page_links}, ${article_words},
linked AS (
    SELECT lang, article_id, lower(array_to_string(regexp_extract_all(anchor, '[\p{L}\p{N}]+'), ' ')) AS phrase
    FROM page_links
    WHERE page_type = 'Article' AND phrase != ''
),
shown AS (
    SELECT t.lang, t.article_id, d.phrase
    FROM (SELECT DISTINCT lang, phrase FROM linked) d
    JOIN article_words w ON w.lang = d.lang AND w.word = split_part(d.phrase, ' ', 1)
    JOIN article_paragraphs t USING (article_id, paragraph_no)
    WHERE contains(' ' || array_to_string(t.words, ' ') || ' ', ' ' || d.phrase || ' ')
)
SELECT lang, phrase, count(DISTINCT article_id) FILTER (is_link) AS linked_pages,
       count(DISTINCT article_id) AS seen_pages, linked_pages / seen_pages AS link_probability
FROM (SELECT *, true AS is_link FROM linked UNION ALL SELECT *, false FROM shown)
GROUP BY lang, phrase
