WITH snapshots AS (
    SELECT *, to_json([form_key, form_name, form_type, revision::VARCHAR, disabled::VARCHAR]) AS definition
    FROM forms_control QUALIFY ord = max(ord) OVER (PARTITION BY study_key, form_id, load_date)),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY study_key, form_id ORDER BY load_date)
            - row_number() OVER (PARTITION BY study_key, form_id, definition ORDER BY load_date) AS run
    FROM snapshots)
SELECT study_key, form_id, min(load_date) AS valid_from,
       lead(min(load_date)) OVER (PARTITION BY study_key, form_id ORDER BY min(load_date)) AS valid_to,
       form_key, form_name, form_type, revision, disabled, count(*) AS snapshot_count
FROM runs GROUP BY study_key, form_id, form_key, form_name, form_type, revision, disabled, run
