-- uses: record_values
WITH RECURSIVE paths AS (
    SELECT study_key, record_id, variable_name AS column_name, token, 1 AS depth FROM record_values
    UNION ALL
    SELECT study_key, record_id, column_name || '_' || e.key, e.value, depth + 1
    FROM paths, json_each(token) e WHERE json_type(token) = 'OBJECT')
SELECT study_key, record_id, column_name, last(token ->> '$' ORDER BY depth) AS value
FROM paths WHERE json_type(token) IS DISTINCT FROM 'OBJECT'
GROUP BY study_key, record_id, column_name
HAVING value <> ''
