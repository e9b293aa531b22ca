-- uses: variables_in_force, live_records, record_values
SELECT v.study_key, v.form_key, v.variable_name, count(r.record_id) AS record_count,
       count(r.record_id) - count(json_kind) AS absent_count,
       count(*) FILTER (json_kind = 'NULL') AS null_count,
       count(*) FILTER (trim(cell, ' ') = '') AS blank_count,
       count(*) FILTER (trim(cell, ' ') <> '') AS filled_count,
       filled_count / nullif(record_count, 0) AS filled_share
FROM variables_in_force v LEFT JOIN live_records r USING (study_key, form_key)
LEFT JOIN record_values USING (record_id, variable_name)
GROUP BY 1, 2, 3
