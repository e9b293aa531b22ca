-- uses: first_subjects, distinct_visits, current_records
WITH entries AS (
    SELECT study_key, subject_key, 'subject' AS kind, subject_id AS id FROM first_subjects
    UNION SELECT study_key, subject_key, 'visit', visit_id FROM distinct_visits
    UNION SELECT study_key, subject_key, 'record', record_id FROM current_records
    UNION SELECT study_key, subject_key, 'query', annotation_id FROM data_queries)
SELECT study_key, subject_key, subject_id, subject_status, site_name,
       coalesce(string_agg(id, ',' ORDER BY id) FILTER (kind = 'visit'), '') AS visit_ids,
       coalesce(string_agg(id, ',' ORDER BY id) FILTER (kind = 'record'), '') AS record_ids,
       coalesce(string_agg(id, ',' ORDER BY id) FILTER (kind = 'query'), '') AS annotation_ids
FROM entries LEFT JOIN first_subjects USING (study_key, subject_key)
WHERE subject_key IS NOT NULL GROUP BY ALL
