-- uses: violations
SELECT request_id, rule, variable_name, v.study_key, batch_id, v.form_key
FROM violations v JOIN write_requests ON origin = 'request' AND row_id = request_id
