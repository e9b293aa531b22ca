-- uses: violations
SELECT study_key, form_key, variable_name, rule, count(*) AS record_count, min(row_id) AS first_record_id
FROM violations WHERE origin = 'record' GROUP BY ALL
