-- uses: pulls_of_the_day
SELECT ord, c.study_key, c.form_id,
       CASE complete WHEN true THEN 'SUCCESS' WHEN false THEN 'FAILED' ELSE extraction_status END AS extraction_status,
       CASE complete WHEN true THEN p.record_count WHEN false THEN NULL ELSE c.record_count END AS record_count,
       coalesce(ended_at, last_extracted) AS last_extracted,
       coalesce(NOT complete, error_message IS NOT NULL) AS has_error
FROM forms_control c
LEFT JOIN pulls_of_the_day p ON p.study_key = c.study_key AND p.form_id = c.form_id
    AND disabled = false AND c.extraction_status IS DISTINCT FROM 'SUCCESS'
WHERE load_date = DATE '2025-06-30'
