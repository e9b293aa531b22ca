-- uses: current_records
SELECT unnest(['json', 'csv']) AS format, record_id, study_key, form_key, coalesce(subject_key, '') AS subject_key,
       coalesce(visit_id, 0) AS visit_id, coalesce(parent_record_id, 0) AS parent_record_id,
       coalesce(record_status, '') AS record_status, coalesce(deleted, false) AS deleted, date_modified,
       coalesce(len(keywords), 0) AS keyword_count, coalesce(len(json_keys(payload)), 0) AS value_count
FROM current_records
