WITH ${pages}, ${page_links}, ${article_words}
SELECT article_id, paragraph_no, link_no, id, anchor,
       right(left(paragraph, start), 50) AS left_text, substr(paragraph, "end" + 1, 50) AS right_text
FROM page_links JOIN article_paragraphs USING (article_id, paragraph_no)
WHERE id != '' AND start >= 0 AND start < "end" AND "end" <= length(paragraph)
  AND substr(paragraph, start::BIGINT + 1, "end"::BIGINT - start) = anchor
