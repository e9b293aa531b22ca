-- uses: current_records
SELECT study_key, record_id, form_key IS NOT NULL AS found, form_key, record_status, deleted, date_modified, record_data
FROM (SELECT DISTINCT study_key, record_id FROM data_queries WHERE record_id IS NOT NULL)
LEFT JOIN current_records USING (study_key, record_id)
