-- uses: needed_pages, page_items
SELECT pull_id, row_number() OVER (PARTITION BY pull_id ORDER BY page_no, item_pos) - 1 AS item_no,
       study_key, endpoint, page_id, item::VARCHAR AS item,
       CASE WHEN json_type(item) = 'OBJECT' THEN len(json_keys(item)) END AS field_count
FROM page_items WHERE page_id IN (SELECT page_id FROM needed_pages WHERE complete)
