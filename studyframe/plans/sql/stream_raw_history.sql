-- uses: page_items, item_fields
SELECT page_id, item_pos, fetched_at::DATE AS load_date, pull_id, study_key, coalesce(as_integer, 0) AS record_id,
       len(json_keys(item)) AS field_count, item::VARCHAR AS raw_item
FROM page_items LEFT JOIN (FROM item_fields WHERE list_name = '' AND field = 'record_id') USING (page_id, item_pos)
WHERE endpoint = 'records' AND json_type(item) = 'OBJECT'
