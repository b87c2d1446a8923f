WITH RECURSIVE ${pages}, ${ancestry}
SELECT *, NOT EXISTS (FROM parents p WHERE p.lang = a.lang AND p.category = a.ancestor) AS ancestor_is_root
FROM ancestry a
