"""Brute-force DuckDB reference queries for some of the jobs in ``queries``. Only suitable for small tables."""

LINE_DEDUP = r"""
WITH lines AS (
    SELECT doc_id, line_no, line,
        list_sort(list_distinct(regexp_extract_all(lower(line), '[^\x20\x09-\x0D]+'))) AS words
    FROM (
        SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
        FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
    )
),
held AS (SELECT doc_id, line_no, len(words) AS size, unnest(words) AS word FROM lines),
removed AS (
    SELECT DISTINCT a.doc_id, a.line_no, true AS is_removed
    FROM held a JOIN held b ON a.word = b.word AND 4 * a.size >= 3 * b.size AND 4 * b.size >= 3 * a.size
    WHERE b.doc_id < a.doc_id OR b.doc_id = a.doc_id AND b.line_no < a.line_no
    GROUP BY a.doc_id, a.line_no, a.size, b.doc_id, b.line_no, b.size
    HAVING 4 * count(*) >= 3 * (a.size + b.size - count(*))
),
cleaned AS (
    SELECT doc_id,
        coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (is_removed IS NULL), '') AS text,
        count(*) FILTER (len(words) > 0) AS n_lines,
        count(is_removed) AS n_removed
    FROM lines LEFT JOIN removed USING (doc_id, line_no)
    GROUP BY doc_id
)
SELECT doc_id, cleaned.text, coalesce(n_lines, 0) AS n_lines, coalesce(n_removed, 0) AS n_removed
FROM documents LEFT JOIN cleaned USING (doc_id)
"""

NEAR_DUPLICATES = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[n : n + 4], ' ') FOR n IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM worded
    WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
links AS (
    SELECT one, other
    FROM (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
        FROM shingles a JOIN shingles b USING (shingle)
        GROUP BY ALL
    )
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 75 * (a.n_shingles + b.n_shingles - shared)
),
reached AS (
    SELECT doc_id, doc_id AS origin FROM documents
    UNION
    SELECT other, origin FROM reached JOIN links ON one = doc_id
)
SELECT doc_id, n_shingles, min(origin) AS component_id, doc_id = min(origin) AS kept
FROM sizes JOIN reached USING (doc_id)
GROUP BY doc_id, n_shingles
"""
