article_paragraphs AS (
    SELECT *, list_transform(regexp_extract_all(paragraph, '[\p{L}\p{N}]+'), lambda word: lower(word)) AS words
    FROM (
        SELECT article_id, lang, wiki_title,
               (generate_subscripts(paragraphs, 1) - 1)::INTEGER AS paragraph_no, unnest(paragraphs) AS paragraph
        FROM articles
    )
    WHERE paragraph IS NOT NULL
),
article_words AS (SELECT article_id, lang, wiki_title, paragraph_no, unnest(words) AS word FROM article_paragraphs)
