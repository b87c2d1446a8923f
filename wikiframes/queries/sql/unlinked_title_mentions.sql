WITH ${pages}, ${page_links}, ${article_words},
titles AS (
    SELECT lang, wiki_title AS target,
           list_transform(regexp_extract_all(title, '[\p{L}\p{N}]+'), lambda word: lower(word)) AS name
    FROM articles
    WHERE len(name) >= 2
),
places AS (SELECT *, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM article_paragraphs)
SELECT p.lang, p.wiki_title AS source, t.target, count(*)::INTEGER AS mentions, min(p.paragraph_no) AS first_paragraph
FROM places p
JOIN titles t ON t.lang = p.lang AND t.name[1] = p.word
ANTI JOIN page_links l ON l.article_id = p.article_id AND l.id = t.target
WHERE p.words[p.place : p.place + len(t.name) - 1] = t.name AND t.target != p.wiki_title
GROUP BY ALL
