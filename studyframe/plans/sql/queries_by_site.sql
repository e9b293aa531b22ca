SELECT DISTINCT site_name, annotation_id, study_key, subject_key, annotation_type, record_id, variable, q.date_created
FROM data_queries q JOIN study_subjects USING (study_key, subject_key)
WHERE site_name IS NOT NULL
