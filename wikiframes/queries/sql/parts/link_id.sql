replace(trim(regexp_replace(trim(split_part(target, '#', 1), ' '), '^:', ''), ' '), ' ', '_')
