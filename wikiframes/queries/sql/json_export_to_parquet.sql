SELECT article_id, lang, title, wiki_title, ns, page_type, redirect,
       paragraphs, links, categories, external_links, highlights
FROM wiki_articles
