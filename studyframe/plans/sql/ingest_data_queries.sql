-- uses: loaded_items, item_fields
SELECT page_id, item_pos, study_key,
       coalesce(integers['annotation_id'], 0) AS annotation_id,
       coalesce(texts['annotation_type'], '') AS annotation_type,
       texts['type'] AS type,
       coalesce(texts['description'], '') AS description,
       coalesce(texts['subject_key'], '') AS subject_key,
       coalesce(integers['record_id'], 0) AS record_id,
       coalesce(texts['variable'], '') AS variable,
       coalesce(times['date_created'], fetched_at) AS date_created,
       coalesce(times['date_modified'], fetched_at) AS date_modified,
       coalesce(posted, 0) AS comment_count,
       coalesce(closing, 0) AS closed_count,
       last_comment_at
FROM loaded_items
LEFT JOIN (
    SELECT page_id, item_pos, max(place) AS posted, count(*) FILTER (field = 'closed' AND as_flag) AS closing,
           max(as_time) FILTER (field = 'date') AS last_comment_at
    FROM item_fields WHERE list_name = 'querycomments' GROUP BY ALL) USING (page_id, item_pos)
WHERE endpoint = 'queries'
