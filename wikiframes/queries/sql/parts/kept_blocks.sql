kept_blocks AS (
    SELECT *, list_filter(blocks, lambda block: regexp_matches(block.paragraph, '[^\x00-\x20]')) AS kept
    FROM parsed_pages
)
