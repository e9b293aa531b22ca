-- uses: record_values
SELECT * FROM record_values SEMI JOIN form_variables USING (study_key, variable_name) WHERE cell IS NOT NULL
