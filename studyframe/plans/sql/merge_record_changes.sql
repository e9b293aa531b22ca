-- uses: current_records, loaded_items
WITH candidates AS (
    SELECT record_id, study_key, date_modified, coalesce(len(json_keys(payload)), 0) AS value_count,
           NULL AS page_id, NULL AS item_pos
    FROM current_records
    UNION ALL
    SELECT integers['record_id'], study_key, coalesce(times['date_modified'], fetched_at), value_count, page_id, item_pos
    FROM loaded_items
    WHERE endpoint = 'records' AND form_id IS NULL AND integers['record_id'] <> 0 AND texts['record_id'] <> 'True')
SELECT record_id, study_key, date_modified, value_count,
       CASE WHEN page_id IS NULL THEN 'kept'
            WHEN record_id IN (SELECT record_id FROM form_records) THEN 'updated' ELSE 'inserted' END AS action,
       page_id
FROM candidates
QUALIFY row_number() OVER (
    PARTITION BY record_id ORDER BY date_modified DESC, page_id DESC NULLS FIRST, item_pos DESC) = 1
