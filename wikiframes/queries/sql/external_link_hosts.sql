WITH ${pages},
urls AS (
    SELECT article_id, lang, link.id AS url,
           regexp_replace(regexp_extract(url, '//([^/?#]*)', 1), '(?s).*@', '') AS authority,
           regexp_replace(lower(regexp_replace(authority, ':[0-9]+$', '')), '^www\.', '') AS host
    FROM (SELECT article_id, lang, unnest(external_links) AS link FROM pages)
)
SELECT host, count(*) AS links, count(DISTINCT url) AS urls, count(DISTINCT article_id) AS pages,
       count(DISTINCT lang)::INTEGER AS languages, count(*) FILTER (url ILIKE 'https://%') AS https_links
FROM urls
WHERE host != ''
GROUP BY host
