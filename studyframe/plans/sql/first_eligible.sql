-- uses: page_items
WITH items AS (
    SELECT *, coalesce(item -> 'formKey', item -> 'form_key') AS form,
           coalesce(item -> 'subjectRecordReport', item -> 'subject_record_report')::VARCHAR AS reportable,
           coalesce(item -> 'siteName', item -> 'site_name') AS site,
           coalesce(item ->> 'siteEnrollmentStatus', item ->> 'site_enrollment_status') AS enrollment
    FROM page_items)
SELECT study_key,
       study_key IS NOT DISTINCT FROM (SELECT arg_min(study_key, page_id) FROM api_pages WHERE endpoint = 'studies')
           AS is_first_study,
       (SELECT first(form ->> '$' ORDER BY page_id, item_pos) FROM items i
        WHERE i.study_key = s.study_key AND endpoint = 'forms' AND json_type(form) = 'VARCHAR' AND reportable = 'true'
          AND (item -> 'disabled')::VARCHAR IS DISTINCT FROM 'true') AS form_key,
       (SELECT first(site ->> '$' ORDER BY page_id, item_pos) FROM items i
        WHERE i.study_key = s.study_key AND endpoint = 'sites' AND json_type(site) = 'VARCHAR'
          AND lower(enrollment) = 'active') AS site_name,
       (SELECT arg_min(subject_key, ord) FROM study_subjects p
        WHERE p.study_key = s.study_key AND lower(subject_status) = 'active') AS subject_key,
       (SELECT arg_min(interval_name, ord) FROM study_intervals p
        WHERE p.study_key = s.study_key AND disabled IS NOT TRUE) AS interval_name
FROM (SELECT DISTINCT study_key FROM api_pages) s
