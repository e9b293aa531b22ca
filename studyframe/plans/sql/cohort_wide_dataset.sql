-- uses: live_records, first_subjects, distinct_visits
WITH cohort AS (
    SELECT record_id, r.study_key, r.subject_key, site_name, interval_name, payload ->> 'seen_on' AS seen,
           [CASE WHEN json_type(token) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN token::DOUBLE END
            FOR token IN json_extract(payload, ['$.weight_kg', '$.pulse', '$.temp_c', '$.bp.sys', '$.bp.dia'])] AS signs
    FROM live_records r JOIN first_subjects USING (study_key, subject_key) JOIN distinct_visits USING (study_key, visit_id)
    WHERE form_key = 'VITALS' AND record_status = 'Record Complete' AND lower(subject_status) = 'active'
      AND interval_name IN ('Screening', 'Baseline'))
SELECT record_id, study_key, subject_key, site_name, interval_name,
       CASE WHEN regexp_full_match(seen, '\d{4}-\d\d-\d\d') THEN TRY_CAST(seen AS DATE) END AS seen_on,
       signs[1] AS weight_kg, signs[2] AS pulse, signs[3] AS temp_c, signs[4] AS bp_sys, signs[5] AS bp_dia
FROM cohort
