pages AS (
    SELECT * FROM wiki_articles
    QUALIFY article_id = max(article_id) OVER (PARTITION BY lang, wiki_title)
),
articles AS (SELECT * FROM pages WHERE page_type = 'Article')
