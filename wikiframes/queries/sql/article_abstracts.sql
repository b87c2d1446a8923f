WITH ${pages},
leads AS (
    SELECT *,
           list_position(list_transform(paragraphs, lambda text: regexp_matches(text, '[^\x00-\x20]')), true) AS place,
           list_transform(coalesce(links[place], []), lambda link: link.id) AS ids,
           list_transform(coalesce(categories, []), lambda link: link.anchor) AS names
    FROM articles
)
SELECT lang, wiki_title, title, paragraphs[place] AS abstract,
       list_filter(ids, lambda id, position: id != '' AND list_position(ids, id) = position) AS lead_links,
       list_sort(list_distinct(list_filter(names, lambda name: name != ''))) AS category_names
FROM leads
WHERE place IS NOT NULL
