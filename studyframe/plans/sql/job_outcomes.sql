-- uses: deciding_polls
SELECT study_key, batch_id, coalesce(d.outcome, 'pending') AS outcome, observed_at AS decided_at,
       coalesce(poll_no, polls) AS polls_used,
       coalesce(d.outcome IN ('failed', 'timed_out', 'not_found'), false) AS is_failure
FROM (SELECT study_key, batch_id, count(DISTINCT poll_id) AS polls FROM job_polls GROUP BY ALL)
LEFT JOIN deciding_polls d USING (study_key, batch_id)
