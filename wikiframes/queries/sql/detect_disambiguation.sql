WITH ${kept_blocks}
SELECT parse_id,
       length(regexp_replace(kept[1].paragraph, '[\x{10000}-\x{10FFFF}]', '..', 'g'))::INTEGER AS first_length,
       CASE WHEN parser_type = 'Article' AND contains(kept[1].paragraph, 'may refer to') AND first_length < 110
            THEN 'Disambiguation' ELSE parser_type END AS page_type,
       page_type != parser_type AS changed
FROM kept_blocks
