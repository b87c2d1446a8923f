WITH ${revisions}
SELECT rev_id, page_id, title, length(text)::INTEGER AS text_length,
       saved_at AS valid_from, next_saved_at AS valid_to, next_saved_at IS NULL AS is_current
FROM revisions
WHERE change_kind != 'delete'
