-- uses: page_items, bad_timestamps
SELECT page_id, item_pos, study_key, endpoint, if(field IS NULL, 'not_object', 'bad_timestamp') AS reason, field
FROM page_items LEFT JOIN bad_timestamps USING (page_id, item_pos)
WHERE field IS NOT NULL OR json_type(item) <> 'OBJECT'
