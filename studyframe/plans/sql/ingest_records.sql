-- uses: loaded_items, item_fields
SELECT page_id, item_pos, study_key,
       coalesce(integers['record_id'], 0) AS record_id,
       coalesce(texts['record_oid'], '') AS record_oid,
       coalesce(integers['form_id'], 0) AS form_id,
       coalesce(texts['form_key'], '') AS form_key,
       coalesce(integers['site_id'], 0) AS site_id,
       coalesce(texts['subject_key'], '') AS subject_key,
       coalesce(integers['visit_id'], 0) AS visit_id,
       coalesce(integers['parent_record_id'], 0) AS parent_record_id,
       coalesce(texts['record_status'], '') AS record_status,
       coalesce(flags['deleted'], false) AS deleted,
       coalesce(times['date_created'], fetched_at) AS date_created,
       coalesce(times['date_modified'], fetched_at) AS date_modified,
       coalesce(keywords, 0) AS keyword_count,
       value_count
FROM loaded_items
LEFT JOIN (SELECT page_id, item_pos, max(place) AS keywords FROM item_fields WHERE list_name = 'keywords' GROUP BY ALL)
    USING (page_id, item_pos)
WHERE endpoint = 'records'
