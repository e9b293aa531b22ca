-- uses: record_values, variables_in_force
SELECT record_id, variable_name, study_key, form_key,
       CASE WHEN declared IN ('number', 'float', 'decimal') OR declared IN ('int', 'integer') AND number = trunc(number)
            THEN number END AS number_value,
       CASE WHEN declared IN ('bool', 'boolean', 'checkbox') AND json_kind = 'BOOLEAN'
            THEN cell = 'true' END AS boolean_value,
       CASE WHEN declared = 'date' AND regexp_full_match(cell, '\d{4}-\d\d-\d\d')
            THEN TRY_CAST(cell AS DATE) END AS date_value,
       CASE WHEN declared NOT IN ('number', 'float', 'decimal', 'int', 'integer', 'bool', 'boolean', 'checkbox', 'date')
            THEN cell END AS text_value,
       concat(number_value, boolean_value, date_value) <> '' OR text_value IS NOT NULL AS converted
FROM record_values JOIN (SELECT *, lower(variable_type) AS declared FROM variables_in_force)
    USING (study_key, form_key, variable_name)
WHERE json_kind <> 'NULL'
