WITH numbered AS (
    SELECT *, row_number() OVER job AS poll_no,
           CASE WHEN job_id IS NULL THEN 'not_found'
                WHEN upper(state) IN ('COMPLETED', 'FAILED', 'CANCELLED') THEN lower(state)
                WHEN observed_at >= first(observed_at) OVER job + INTERVAL 300 SECOND THEN 'timed_out' END AS outcome
    FROM (SELECT DISTINCT * FROM job_polls)
    WINDOW job AS (PARTITION BY study_key, batch_id ORDER BY observed_at, poll_id))
SELECT * FROM numbered WHERE outcome IS NOT NULL
QUALIFY poll_no = min(poll_no) OVER (PARTITION BY study_key, batch_id)
