-- uses: violations, deciding_polls
WITH batches AS (
    SELECT study_key, batch_id, count(*) AS request_count,
           bool_or(request_id IN (SELECT row_id FROM violations WHERE origin = 'request')) AS rejected
    FROM write_requests GROUP BY study_key, batch_id)
SELECT b.study_key, b.batch_id, request_count, if(rejected, 'rejected', coalesce(outcome, 'pending')) AS outcome,
       observed_at AS decided_at, result_url
FROM batches b LEFT JOIN deciding_polls p ON p.study_key = b.study_key AND p.batch_id = b.batch_id AND NOT rejected
