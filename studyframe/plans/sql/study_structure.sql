WITH known AS (FROM forms_control QUALIFY ord = max(ord) OVER (PARTITION BY study_key, form_id)),
listed AS (
    SELECT study_key, interval_id, unnest(forms).form_id AS form_id, generate_subscripts(forms, 1) AS place
    FROM study_intervals),
kept AS (
    SELECT interval_id, form_id, form_key, row_number() OVER (PARTITION BY interval_id ORDER BY place) AS form_pos
    FROM listed JOIN known USING (study_key, form_id)),
fields AS (
    SELECT *, row_number() OVER (PARTITION BY study_key, form_id ORDER BY ord) AS variable_pos FROM form_variables)
SELECT study_key, interval_id, interval_pos, interval_name, coalesce(form_pos, 0) AS form_pos, form_id, kept.form_key,
       coalesce(variable_pos, 0) AS variable_pos, variable_id, variable_name, variable_type
FROM (SELECT *, row_number() OVER (PARTITION BY study_key ORDER BY ord) AS interval_pos FROM study_intervals)
LEFT JOIN kept USING (interval_id) LEFT JOIN fields USING (study_key, form_id)
