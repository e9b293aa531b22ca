-- uses: record_values, codings_in_force
SELECT record_id, study_key, variable, cell AS term, if(code IS NULL, 'uncoded', 'stale') AS problem,
       value AS coded_value, code
FROM (SELECT *, variable_name AS variable FROM record_values)
LEFT JOIN codings_in_force USING (study_key, record_id, variable)
WHERE deleted IS NOT TRUE AND (form_key, variable) IN (('AE', 'event_term'), ('MEDS', 'drug_name'))
  AND json_kind = 'VARCHAR' AND trim(cell, ' ') <> '' AND value IS DISTINCT FROM cell
