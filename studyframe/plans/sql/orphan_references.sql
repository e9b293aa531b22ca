-- uses: current_records
WITH to_subjects AS (
    SELECT 'record' AS source, record_id AS source_id, study_key, subject_key FROM current_records
    UNION SELECT 'visit', visit_id, study_key, subject_key FROM subject_visits
    UNION SELECT 'query', annotation_id, study_key, subject_key FROM data_queries),
to_records(source, source_id, column_name, study_key, record_id) AS (
    SELECT 'record', record_id, 'parent_record_id', study_key, parent_record_id FROM current_records
    UNION SELECT 'query', annotation_id, 'record_id', study_key, record_id FROM data_queries
    UNION SELECT 'revision', record_revision_id, 'record_id', study_key, record_id FROM record_revisions)
SELECT source, source_id, 'subject_key' AS column_name, study_key, subject_key AS missing_value
FROM to_subjects ANTI JOIN study_subjects USING (study_key, subject_key) WHERE subject_key <> ''
UNION ALL
SELECT source, source_id, column_name, study_key, record_id::VARCHAR
FROM to_records ANTI JOIN current_records USING (study_key, record_id) WHERE record_id <> 0
UNION ALL
SELECT 'record', record_id, 'visit_id', study_key, visit_id::VARCHAR
FROM current_records ANTI JOIN subject_visits USING (study_key, visit_id) WHERE visit_id <> 0
