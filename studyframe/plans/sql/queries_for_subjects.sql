-- uses: query_states
SELECT annotation_id, study_key, subject_key, annotation_type, record_id, variable, description, state
FROM query_states SEMI JOIN (FROM study_subjects WHERE lower(subject_status) = 'active') USING (study_key, subject_key)
WHERE annotation_type IN ('question', 'record')
