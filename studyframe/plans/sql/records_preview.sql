-- uses: current_records
SELECT study_key, row_number() OVER (PARTITION BY study_key ORDER BY record_id) AS position, record_id, form_key,
       subject_key, record_status, date_modified, count(*) OVER (PARTITION BY study_key) AS total_records
FROM current_records QUALIFY position <= 5
