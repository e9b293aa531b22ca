-- uses: page_items
WITH sites AS (
    SELECT DISTINCT study_key, name ->> '$' AS site_name, true AS site_known
    FROM (SELECT study_key, coalesce(item -> 'siteName', item -> 'site_name') AS name
          FROM page_items WHERE endpoint = 'sites')
    WHERE json_type(name) = 'VARCHAR'),
checked AS (
    SELECT study_key, batch_id, request_id,
           'Index ' || (row_number() OVER (PARTITION BY study_key, batch_id ORDER BY request_id) - 1) || ': ' AS lead_in,
           CASE WHEN coalesce(site_name, '') = '' THEN 'siteName is required'
                WHEN site_known IS NULL THEN 'site ''' || site_name || ''' not found' END AS site_error,
           CASE WHEN coalesce(subject_key, '') = '' THEN 'subjectKey is required'
                WHEN subject_known IS NULL THEN 'subject with subjectKey ' || subject_key || ' not found'
           END AS subject_error
    FROM write_requests LEFT JOIN sites USING (study_key, site_name)
    LEFT JOIN (SELECT DISTINCT study_key, subject_key, true AS subject_known FROM study_subjects)
        USING (study_key, subject_key)
    WHERE kind = 'register')
SELECT study_key, batch_id, count(*) AS request_count, count(site_error) + count(subject_error) AS error_count,
       if(error_count = 0, 'submitted', 'rejected') AS status,
       string_agg(nullif(concat_ws('; ', lead_in || site_error, lead_in || subject_error), ''), '; ' ORDER BY request_id)
           AS message
FROM checked GROUP BY study_key, batch_id
