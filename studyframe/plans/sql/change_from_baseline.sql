-- uses: record_values, distinct_visits
WITH measured AS (
    SELECT record_id, variable_name, study_key, subject_key, form_key, interval_name, visit_date, number
    FROM record_values r JOIN distinct_visits USING (study_key, subject_key, visit_id)
    WHERE r.deleted IS NOT TRUE AND visit_date IS NOT NULL AND number IS NOT NULL),
baselines AS (
    SELECT study_key, subject_key, form_key, variable_name, max(visit_date) AS baseline_date,
           arg_max(number, (visit_date, record_id)) AS baseline_value
    FROM measured WHERE interval_name = 'Baseline' GROUP BY ALL)
SELECT record_id, variable_name, study_key, subject_key, form_key, interval_name,
       visit_date::DATE - baseline_date::DATE AS days_since, number AS value, baseline_value,
       number - baseline_value AS change
FROM measured JOIN baselines USING (study_key, subject_key, form_key, variable_name)
WHERE visit_date > baseline_date
