-- uses: form_pulls
SELECT started_at::DATE AS load_date, study_key, form_id, record_count, value_count, ended_at AS extraction_timestamp
FROM form_pulls
QUALIFY pull_id = max(pull_id) OVER (PARTITION BY started_at::DATE, study_key, form_id) AND complete
