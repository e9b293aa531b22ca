-- uses: declared_cells, record_columns
WITH headed AS (
    SELECT variable_name, min(ord) AS listed, coalesce(nullif(last(label ORDER BY ord), ''), variable_name) AS header
    FROM form_variables GROUP BY variable_name),
kept AS (
    SELECT * FROM headed WHERE lower(header) NOT IN (SELECT lower(column_name) FROM record_columns)
    QUALIFY listed = min(listed) OVER (PARTITION BY lower(header)))
SELECT study_key, record_id, header, column_no, cell AS value
FROM declared_cells JOIN (SELECT *, 7 + row_number() OVER (ORDER BY listed) AS column_no FROM kept) USING (variable_name)
WHERE cell <> ''
