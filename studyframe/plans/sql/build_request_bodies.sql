SELECT request_id, study_key, batch_id, kind, '{' || concat_ws(',',
    coalesce('"formKey":' || to_json(nullif(form_key, '')), '"formId":' || form_id),
    '"data":' || if(json_type(TRY_CAST(record_data AS JSON)) = 'OBJECT', record_data, '{}'),
    CASE WHEN kind <> 'register' THEN coalesce(
        '"subjectKey":' || to_json(nullif(subject_key, '')), '"subjectId":' || subject_id,
        '"subjectOid":' || to_json(nullif(subject_oid, ''))) END,
    CASE kind WHEN 'register' THEN coalesce('"siteName":' || to_json(nullif(site_name, '')), '"siteId":' || site_id)
              WHEN 'scheduled' THEN coalesce(
                  '"intervalName":' || to_json(nullif(interval_name, '')), '"intervalId":' || interval_id) END
    ) || '}' AS body
FROM write_requests WHERE kind IN ('register', 'scheduled', 'new')
