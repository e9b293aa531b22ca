SELECT *, count(*) OVER (PARTITION BY study_key, form_key, variable_name) AS definitions
FROM form_variables
QUALIFY row_number() OVER (PARTITION BY study_key, form_key, variable_name ORDER BY ord DESC, variable_id DESC) = 1
