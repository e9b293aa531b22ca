-- uses: record_values
SELECT study_key, record_id, form_id, variable_name, cell AS value, date_modified AS timestamp FROM record_values
