WITH ${kept_blocks}
SELECT parse_id,
       coalesce(list_count(flatten(list_transform(kept, lambda block: block.links))), 0)::INTEGER AS link_count,
       if(parser_type = 'Disambiguation' AND link_count = 1 AND redirect != '', 'Redirect', parser_type) AS page_type,
       page_type != parser_type AS changed
FROM kept_blocks
