-- uses: record_values
SELECT record_id, study_key, form_key, subject_key, number AS grade, payload ->> 'outcome' AS outcome
FROM record_values
WHERE variable_name = 'grade' AND number >= 2 AND (payload -> 'serious')::VARCHAR = 'false'
  AND (payload -> 'outcome')::VARCHAR IN ('"2"', '"3"', '"4"')
