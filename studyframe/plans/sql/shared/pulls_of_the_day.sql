-- uses: form_pulls
SELECT * FROM form_pulls WHERE pull_id IN (
    SELECT max(pull_id) FROM api_pages
    WHERE endpoint = 'records' AND fetched_at::DATE = DATE '2025-06-30' GROUP BY study_key, form_id)
