-- uses: record_columns
SELECT arg_min(variable_name, ord) AS variable_name, 7 + row_number() OVER (ORDER BY min(ord)) AS column_no
FROM form_variables v
WHERE lower(v.variable_name) NOT IN (SELECT lower(column_name) FROM record_columns)
GROUP BY lower(v.variable_name)
