-- uses: declared_cells, wide_columns
SELECT study_key, record_id, variable_name AS column_name, column_no, cell AS value
FROM declared_cells JOIN wide_columns USING (variable_name)
