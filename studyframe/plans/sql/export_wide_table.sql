-- uses: current_records
WITH declared AS (
    SELECT study_key, list(variable_name) AS names FROM form_variables
    WHERE form_key IN ('VITALS', 'LAB')
      AND variable_name IN ('weight_kg', 'pulse', 'temp_c', 'bp', 'hemoglobin', 'glucose', 'fasting')
    GROUP BY study_key)
SELECT study_key, record_id, coalesce(subject_key, '') AS subject_key, coalesce(visit_id, 0) AS visit_id, form_id,
       coalesce(record_status, '') AS record_status,
       replace(strftime(date_created, '%Y-%m-%dT%H:%M:%S.%fZ'), '.000000', '') AS date_created,
       if('weight_kg' IN names, payload ->> 'weight_kg', NULL) AS weight_kg,
       if('pulse' IN names, payload ->> 'pulse', NULL) AS pulse,
       if('temp_c' IN names, payload ->> 'temp_c', NULL) AS temp_c,
       if('bp' IN names, payload ->> 'bp', NULL) AS bp,
       if('hemoglobin' IN names, payload ->> 'hemoglobin', NULL) AS hemoglobin,
       if('glucose' IN names, payload ->> 'glucose', NULL) AS glucose,
       if('fasting' IN names, payload ->> 'fasting', NULL) AS fasting
FROM current_records JOIN declared USING (study_key)
WHERE form_key IN ('VITALS', 'LAB')
