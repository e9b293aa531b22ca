-- uses: violations
WITH faults AS (
    SELECT row_id, min(CASE rule WHEN 'unknown_form' THEN 1 WHEN 'unknown_variable' THEN 2
                                 WHEN 'missing_required' THEN 3 ELSE 4 END) AS gravest
    FROM violations WHERE origin = 'request' GROUP BY row_id)
SELECT study_key, batch_id, if(count(row_id) = 0, 'submitted', 'rejected') AS status, count(*) AS request_count,
       if(count(row_id) = 0, count(*), 0) AS sent_count, min(row_id) AS bad_request_id,
       ['unknown_form', 'unknown_variable', 'missing_required', 'bad_value'][arg_min(gravest, row_id)] AS fault
FROM write_requests LEFT JOIN faults ON row_id = request_id
GROUP BY study_key, batch_id
