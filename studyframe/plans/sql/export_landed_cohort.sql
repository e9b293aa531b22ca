-- uses: published_items, record_columns
WITH forms AS (
    SELECT study_key, entity_id AS form_id, texts['form_key'] AS form_key
    FROM published_items WHERE endpoint = 'forms' AND texts['form_key'] <> ''),
on_forms AS (
    SELECT * FROM (SELECT *, integers['form_id'] AS form_id FROM (SELECT * EXCLUDE (form_id) FROM published_items))
    JOIN forms USING (study_key, form_id)),
variables AS (
    SELECT study_key, form_key, ord, texts['variable_name'] AS variable_name, coalesce(texts['label'], '') AS label
    FROM on_forms WHERE endpoint = 'variables' AND texts['variable_name'] <> ''),
members AS (
    SELECT study_key, coalesce(texts['subject_key'], '') AS subject_key
    FROM published_items WHERE endpoint = 'subjects' AND texts['subject_status'] IN ('Active', 'Enrolled')),
cells AS (
    SELECT study_key, form_key, entity_id AS record_id, coalesce(texts['subject_key'], '') AS subject_key,
           e.key AS variable_name, e.value ->> '$' AS cell
    FROM on_forms, json_each(coalesce(item -> 'recordData', item -> 'record_data')) e
    WHERE endpoint = 'records' AND texts['record_status'] = 'Record Complete' AND value_count > 0),
headed AS (
    SELECT form_key, variable_name, min(ord) AS first_ord,
           coalesce(nullif(arg_max(label, ord), ''), variable_name) AS title
    FROM variables GROUP BY form_key, variable_name),
layout AS (
    SELECT form_key, arg_min(variable_name, first_ord) AS variable_name, arg_min(title, first_ord) AS header,
           4 + row_number() OVER (PARTITION BY form_key ORDER BY min(first_ord)) AS columns_before
    FROM headed WHERE lower(title) NOT IN (SELECT lower(column_name) FROM record_columns)
    GROUP BY form_key, lower(title))
SELECT form_key, study_key, record_id, columns_before // 18 + 1 AS part_no, columns_before % 18 + 3 AS column_no,
       header, cell AS value
FROM cells
SEMI JOIN members USING (study_key, subject_key)
SEMI JOIN variables USING (study_key, form_key, variable_name)
JOIN layout USING (form_key, variable_name)
WHERE cell IS NOT NULL
