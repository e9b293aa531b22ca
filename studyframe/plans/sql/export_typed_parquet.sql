-- uses: current_records, declared_cells, wide_columns, record_columns
WITH exported AS (SELECT count(*) AS total FROM current_records SEMI JOIN form_variables USING (study_key)),
types AS (
    SELECT variable_name,
           CASE WHEN bool_and(lower(variable_type) IN ('int', 'integer')) THEN 'bigint'
                WHEN bool_and(lower(variable_type) IN ('int', 'integer', 'number', 'float', 'decimal')) THEN 'double'
                WHEN bool_and(lower(variable_type) IN ('bool', 'boolean', 'checkbox')) THEN 'boolean'
                WHEN bool_and(lower(variable_type) = 'date') THEN 'date' ELSE 'string' END AS column_type
    FROM form_variables GROUP BY variable_name)
SELECT column_no, column_name, if(column_name LIKE '%Id', 'bigint', 'string') AS column_type,
       (FROM exported) AS row_count, (FROM exported) AS filled_count
FROM record_columns
UNION ALL
SELECT column_no, variable_name, column_type, (FROM exported), count(cell) FILTER (CASE column_type
           WHEN 'bigint' THEN number = trunc(number)
           WHEN 'double' THEN number IS NOT NULL
           WHEN 'boolean' THEN json_kind = 'BOOLEAN'
           WHEN 'date' THEN TRY_CAST(cell AS DATE)::VARCHAR = cell ELSE true END)
FROM wide_columns JOIN types USING (variable_name) LEFT JOIN declared_cells USING (variable_name)
GROUP BY column_no, variable_name, column_type
