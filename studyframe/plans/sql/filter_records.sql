-- uses: current_records
SELECT record_id, study_key, form_key, subject_key, record_status, date_created, date_modified, record_data
FROM current_records
WHERE form_key IN ('AE', 'MEDS', 'LAB') AND record_status <> 'Record Locked' AND date_modified >= '2024-01-01'
  AND date_created < '2025-01-01' AND NOT deleted AND parent_record_id IS NULL
