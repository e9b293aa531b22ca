-- uses: resolved_requests, violations
SELECT request_id, r.study_key, batch_id, r.form_key,
       if(count(rule) = 0, 'accepted', 'quarantined') AS route, count(rule) AS violation_count
FROM resolved_requests r LEFT JOIN violations ON origin = 'request' AND row_id = request_id
GROUP BY ALL
