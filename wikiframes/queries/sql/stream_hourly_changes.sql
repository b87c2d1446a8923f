SELECT to_timestamp(floor(epoch(saved_at) / 3600) * 3600) AS hour_start, lang,
       coalesce(labels.ns_label, 'Unknown') AS ns_label,
       count(*) AS revisions,
       count(*) FILTER (change_kind = 'create') AS creates,
       count(*) FILTER (change_kind = 'delete') AS deletes,
       count(*) FILTER (epoch(received_at) - epoch(saved_at) > 3600) AS late
FROM (SELECT DISTINCT * FROM page_revisions) LEFT JOIN namespace_labels labels USING (ns)
GROUP BY ALL
