-- uses: resolved_requests, live_records, variables_in_force, type_rules
-- Every dictionary violation of a request or a live record.
WITH checked AS (
    SELECT 'request' AS origin, request_id AS row_id, study_key, form_key, payload FROM resolved_requests
    UNION ALL SELECT 'record', record_id, study_key, form_key, payload FROM live_records),
given AS (
    SELECT origin, row_id, study_key, form_key, e.key AS variable_name, e.type AS json_kind
    FROM (FROM checked SEMI JOIN variables_in_force USING (study_key, form_key)), json_each(payload) e),
declared AS (
    SELECT origin, row_id, study_key, form_key, variable_name, variable_type, required, accepted
    FROM checked JOIN variables_in_force USING (study_key, form_key)
    LEFT JOIN type_rules ON type_name = lower(variable_type))
SELECT origin, row_id, study_key, form_key, variable_name,
       CASE WHEN variable_type IS NULL THEN 'unknown_variable'
            WHEN json_kind IS NULL THEN if(required, 'missing_required', NULL)
            WHEN json_kind = 'NULL' THEN NULL
            WHEN accepted IS NULL THEN 'unknown_type'
            WHEN NOT list_contains(accepted, json_kind) THEN 'wrong_type' END AS rule
FROM given FULL JOIN declared USING (origin, row_id, study_key, form_key, variable_name)
WHERE rule IS NOT NULL
UNION ALL
SELECT origin, row_id, study_key, form_key, '', 'unknown_form'
FROM checked ANTI JOIN variables_in_force USING (study_key, form_key)
