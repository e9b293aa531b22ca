-- uses: current_records, declared_cells, wide_columns, record_columns
WITH exported AS (SELECT count(*) AS total FROM current_records SEMI JOIN form_variables USING (study_key)),
whole AS (
    SELECT column_no, column_name, (FROM exported) AS filled_count FROM record_columns
    UNION ALL
    SELECT column_no, variable_name, count(cell) FROM wide_columns LEFT JOIN declared_cells USING (variable_name)
    GROUP BY ALL),
placed AS (
    SELECT *, unnest(if(column_no <= 2, range((width - 3) // 62 + 1), [(column_no - 3) // 62])) AS part
    FROM (SELECT *, count(*) OVER () AS width FROM whole))
SELECT if(width <= 64, 'records', 'records_part' || (part + 1)) AS table_name,
       if(column_no <= 2, column_no, column_no - 62 * part) AS column_no,
       column_name, (FROM exported) AS row_count, filled_count
FROM placed
