WITH link_lists AS (
    SELECT article_id, paragraphs[generate_subscripts(links, 1)] AS paragraph, unnest(links) AS list FROM wiki_articles
),
links AS (SELECT * FROM (SELECT article_id, paragraph, unnest(list) AS link FROM link_lists) WHERE link IS NOT NULL),
faults(article_id, fault) AS (
    (SELECT article_id, 'superseded' FROM wiki_articles
     QUALIFY article_id < max(article_id) OVER (PARTITION BY lang, wiki_title))
    UNION ALL SELECT article_id, 'wrong_wiki_title' FROM wiki_articles WHERE wiki_title != replace(title, ' ', '_')
    UNION ALL SELECT article_id, 'no_content' FROM wiki_articles WHERE paragraphs IS NULL
    UNION ALL SELECT article_id, 'misaligned' FROM wiki_articles
              WHERE coalesce(len(paragraphs), 0) != coalesce(len(links), 0)
    UNION ALL SELECT article_id, 'blank_paragraph' FROM (SELECT article_id, unnest(paragraphs) AS text FROM wiki_articles)
              WHERE regexp_full_match(coalesce(text, ''), '[\x00-\x20]*')
    UNION ALL SELECT article_id, 'null_link_list' FROM link_lists WHERE list IS NULL
    UNION ALL SELECT article_id, 'empty_target' FROM links WHERE coalesce(link.id, '') = ''
    UNION ALL SELECT article_id, 'bad_span' FROM links
              WHERE (link.start >= 0 AND link."end" BETWEEN link.start AND length(paragraph)
                     AND substr(paragraph, link.start::BIGINT + 1, link."end"::BIGINT - link.start) = link.anchor) IS NOT TRUE
)
SELECT article_id, fault, count(*)::INTEGER AS occurrences FROM faults GROUP BY ALL
