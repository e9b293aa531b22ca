-- uses: current_records, distinct_visits
SELECT entity, entity_id, study_key, coalesce(subject_key, '') AS subject_key,
       replace(strftime(changed, '%Y-%m-%dT%H:%M:%S.%fZ'), '.000000', '') AS date_modified
FROM (
    SELECT 'records' AS entity, record_id AS entity_id, study_key, subject_key, deleted, date_modified AS changed
    FROM current_records
    UNION ALL SELECT 'subjects', subject_id, study_key, subject_key, deleted, date_modified FROM study_subjects
    UNION ALL SELECT 'visits', visit_id, study_key, subject_key, deleted, date_modified FROM distinct_visits)
WHERE deleted IS NOT TRUE AND changed >= TIMESTAMP '2024-07-01'
