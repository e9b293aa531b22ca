-- uses: variables_in_force
SELECT study_key, form_key, variable_name, form_id, variable_id, variable_type,
       CASE WHEN lower(variable_type) IN ('string', 'text') THEN 'string'
            WHEN lower(variable_type) IN ('number', 'int', 'integer', 'float', 'decimal') THEN 'number'
            WHEN lower(variable_type) IN ('memo', 'date', 'radio', 'dropdown', 'checkbox') THEN lower(variable_type)
       END AS canonical_type,
       label, coalesce(required, false) AS required, definitions
FROM variables_in_force
