-- uses: live_records, codings_in_force, first_subjects
SELECT study_key, coalesce(code, '') AS code, count(*) AS event_count,
       count(*) FILTER ((payload -> 'serious')::VARCHAR = 'true') AS serious_count,
       count(DISTINCT subject_key) AS subject_count, subject_count / any_value(population) AS incidence
FROM live_records
JOIN (SELECT study_key, subject_key, count(*) OVER (PARTITION BY study_key) AS population FROM first_subjects)
    USING (study_key, subject_key)
LEFT JOIN (FROM codings_in_force WHERE variable = 'event_term') USING (study_key, record_id)
WHERE form_key = 'AE'
GROUP BY 1, 2
