WITH ${kept_blocks}
SELECT parse_id,
       list_transform(kept, lambda block: block.paragraph) AS paragraphs,
       list_transform(kept, lambda block: block.links) AS links,
       coalesce(len(blocks) - len(kept), 0)::INTEGER AS dropped
FROM kept_blocks
