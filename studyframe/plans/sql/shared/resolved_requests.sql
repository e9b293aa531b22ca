SELECT request_id, study_key, batch_id,
       coalesce(nullif(form_key, ''), (
           SELECT arg_max(v.form_key, (v.ord, v.variable_id)) FROM form_variables v
           WHERE v.study_key = r.study_key AND v.form_id = r.form_id)) AS form_key,
       CASE WHEN json_type(TRY_CAST(record_data AS JSON)) = 'OBJECT' THEN record_data END AS payload
FROM write_requests r
