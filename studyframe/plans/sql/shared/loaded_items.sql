-- uses: page_items, item_fields, bad_timestamps
-- The loadable objects, with a map per way of reading their own fields.
SELECT page_items.*, texts, integers, flags, times, optional_times,
       coalesce(len(json_keys(coalesce(item -> 'recordData', item -> 'record_data'))), 0) AS value_count
FROM page_items
LEFT JOIN (
    SELECT page_id, item_pos,
           map_from_entries(list((field, as_text))) AS texts,
           map_from_entries(list((field, as_integer))) AS integers,
           map_from_entries(list((field, as_flag))) AS flags,
           map_from_entries(list((field, as_time))) AS times,
           map_from_entries(list((field, if(is_empty, NULL, as_time)))) AS optional_times
    FROM item_fields WHERE list_name = '' GROUP BY ALL) USING (page_id, item_pos)
ANTI JOIN bad_timestamps USING (page_id, item_pos)
WHERE json_type(item) = 'OBJECT'
