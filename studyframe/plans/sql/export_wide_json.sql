-- uses: current_records, declared_cells, wide_columns
SELECT study_key, record_id, coalesce(subject_key, '') AS subject_key, coalesce(visit_id, 0) AS visit_id, form_id,
       coalesce(record_status, '') AS record_status,
       replace(strftime(date_created, '%Y-%m-%dT%H:%M:%S.%fZ'), '.000000', '') AS date_created,
       7 + (SELECT count(*) FROM wide_columns) AS field_count, coalesce(filled, 0) AS filled_count
FROM current_records
LEFT JOIN (SELECT record_id, count(*) AS filled FROM declared_cells JOIN wide_columns USING (variable_name) GROUP BY ALL)
    USING (record_id)
WHERE study_key IN (SELECT study_key FROM form_variables)
