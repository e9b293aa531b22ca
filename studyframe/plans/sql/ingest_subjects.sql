-- uses: loaded_items, item_fields
WITH keywords AS (
    SELECT page_id, item_pos, place, coalesce(max(as_text) FILTER (field = 'keyword_key'), '') AS keyword_key
    FROM item_fields WHERE list_name = 'keywords' GROUP BY ALL)
SELECT page_id, item_pos, study_key,
       coalesce(integers['subject_id'], 0) AS subject_id,
       coalesce(texts['subject_oid'], '') AS subject_oid,
       coalesce(texts['subject_key'], '') AS subject_key,
       coalesce(texts['subject_status'], '') AS subject_status,
       coalesce(integers['site_id'], 0) AS site_id,
       coalesce(texts['site_name'], '') AS site_name,
       coalesce(flags['deleted'], false) AS deleted,
       coalesce(times['enrollment_start_date'], fetched_at) AS enrollment_start_date,
       coalesce(times['date_created'], fetched_at) AS date_created,
       coalesce(times['date_modified'], fetched_at) AS date_modified,
       coalesce(joined, '') AS keyword_keys
FROM loaded_items
LEFT JOIN (SELECT page_id, item_pos, string_agg(keyword_key, ',' ORDER BY place) AS joined FROM keywords GROUP BY ALL)
    USING (page_id, item_pos)
WHERE endpoint = 'subjects'
