WITH replies AS (
    SELECT study_key, batch_id, job_id, observed_at, coalesce(state, '') AS state,
           CASE WHEN regexp_full_match(progress, '\s*[+-]?\d+\s*') THEN progress::BIGINT ELSE 0 END AS progress,
           coalesce(result_url, '') AS result_url
    FROM job_polls
    QUALIFY row_number() OVER (PARTITION BY study_key, batch_id ORDER BY observed_at DESC, poll_id DESC) = 1
        AND job_id IS NOT NULL)
SELECT study_key, batch_id, job_id IS NOT NULL AS found, job_id, observed_at, state, progress, result_url
FROM (SELECT DISTINCT study_key, batch_id FROM write_requests) LEFT JOIN replies USING (study_key, batch_id)
