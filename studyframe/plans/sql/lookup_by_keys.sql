-- uses: first_subjects, loaded_items
WITH named AS (
    SELECT *, coalesce(item -> 'studyKey', item -> 'study_key') AS own_key FROM loaded_items WHERE endpoint = 'studies'),
listed AS (
    SELECT own_key ->> '$' AS study_key, coalesce(integers['study_id'], 0) AS study_id,
           coalesce(texts['study_name'], '') AS study_name
    FROM named WHERE json_type(own_key) = 'VARCHAR'
    QUALIFY row_number() OVER (PARTITION BY own_key ->> '$' ORDER BY page_id, item_pos) = 1)
SELECT study_key, subject_key, subject_id IS NOT NULL AS subject_found, subject_id, subject_status, site_name,
       study_id IS NOT NULL AS study_found, study_id, study_name
FROM (SELECT DISTINCT study_key, subject_key FROM write_requests WHERE subject_key <> '')
LEFT JOIN first_subjects USING (study_key, subject_key)
LEFT JOIN listed USING (study_key)
