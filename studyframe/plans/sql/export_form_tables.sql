-- uses: current_records, record_values, record_columns
WITH layout AS (
    SELECT form_key, arg_min(variable_name, ord) AS variable_name,
           7 + row_number() OVER (PARTITION BY form_key ORDER BY min(ord)) AS column_no
    FROM form_variables v WHERE lower(v.variable_name) NOT IN (SELECT lower(column_name) FROM record_columns)
    GROUP BY form_key, lower(v.variable_name)),
cells AS (
    SELECT record_id, column_no, variable_name, cell
    FROM record_values SEMI JOIN form_variables USING (study_key, form_key, variable_name)
    JOIN layout USING (form_key, variable_name) WHERE cell IS NOT NULL)
SELECT form_key, study_key, record_id, coalesce(column_no, 0) AS column_no, variable_name AS column_name, cell AS value
FROM current_records LEFT JOIN cells USING (record_id)
