-- uses: live_records
SELECT record_id, study_key, form_key, subject_key, record_status, date_modified, record_data FROM live_records
