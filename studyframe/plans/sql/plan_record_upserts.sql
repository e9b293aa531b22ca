-- uses: live_records
WITH resolved AS (
    SELECT request_id, study_key, nullif(form_key, '') AS form_key, form_id,
           (SELECT arg_min(s.subject_key, s.ord) FROM study_subjects s WHERE s.study_key = r.study_key AND CASE
                WHEN r.subject_key <> '' THEN s.subject_key = r.subject_key
                WHEN r.subject_id IS NOT NULL THEN s.subject_id = r.subject_id
                ELSE s.subject_oid = nullif(r.subject_oid, '') END) AS subject_key,
           (SELECT arg_min(i.interval_id, i.ord) FROM study_intervals i WHERE i.study_key = r.study_key AND CASE
                WHEN r.interval_name <> '' THEN i.interval_name = r.interval_name
                ELSE i.interval_id = r.interval_id END) AS interval_id
    FROM write_requests r WHERE kind = 'scheduled'),
targets AS (
    SELECT request_id, arg_max(record_id, (date_modified, record_id)) AS target_record_id
    FROM resolved r JOIN live_records l USING (study_key, subject_key, interval_id)
    WHERE if(r.form_key IS NULL, l.form_id = r.form_id, l.form_key = r.form_key) GROUP BY request_id)
SELECT request_id, study_key, subject_key, interval_id,
       CASE WHEN subject_key IS NULL OR interval_id IS NULL OR form_key IS NULL AND form_id IS NULL THEN 'unresolved'
            WHEN target_record_id IS NULL THEN 'create' ELSE 'update' END AS action,
       target_record_id
FROM resolved LEFT JOIN targets USING (request_id)
