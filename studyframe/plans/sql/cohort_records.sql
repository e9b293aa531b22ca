-- uses: current_records
WITH members AS (FROM study_subjects WHERE subject_status IN ('Active', 'Enrolled')),
attended AS (
    FROM subject_visits SEMI JOIN members USING (study_key, subject_key) WHERE interval_name IN ('Screening', 'Baseline'))
SELECT record_id, study_key, subject_key, visit_id, form_key, record_status, deleted, date_modified, record_data
FROM current_records SEMI JOIN members USING (study_key, subject_key) SEMI JOIN attended USING (study_key, visit_id)
WHERE record_status = 'Record Complete'
