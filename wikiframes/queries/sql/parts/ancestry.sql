${memberships},
parents AS (SELECT lang, wiki_title AS category, category AS parent FROM memberships WHERE ns = 14),
ancestry(lang, category, ancestor, distance) USING KEY (lang, category, ancestor) AS (
    SELECT lang, category, parent, 1 FROM parents
    UNION ALL
    SELECT DISTINCT a.lang, a.category, p.parent, a.distance + 1
    FROM ancestry a
    JOIN parents p ON p.lang = a.lang AND p.category = a.ancestor
    ANTI JOIN recurring.ancestry known ON known.lang = a.lang AND known.category = a.category AND known.ancestor = p.parent
)
