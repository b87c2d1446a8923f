list_filter(list_distinct(list_transform(
    regexp_extract_all(coalesce(text, ''), '\[\[([^\[\]|\n]*)(\|[^\[\]\n]*)?\]\]', 1),
    lambda target: ${link_id}
)), lambda id: id != '')
