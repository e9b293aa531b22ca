-- uses: distinct_visits, live_records
WITH expected AS (
    SELECT DISTINCT study_key, interval_id, unnest(forms).form_key AS form_key
    FROM study_intervals WHERE disabled IS NOT TRUE)
SELECT visit_id, form_key, study_key, v.subject_key, v.interval_id, visit_date, count(record_id) AS record_count,
       if(count(record_id) = 0, 'missing', 'not_complete') AS problem
FROM distinct_visits v JOIN expected USING (study_key, interval_id)
LEFT JOIN live_records USING (study_key, visit_id, form_key)
WHERE visit_date IS NOT NULL AND v.deleted IS NOT TRUE AND form_key IS NOT NULL
GROUP BY ALL HAVING count(*) FILTER (record_status = 'Record Complete') = 0
