-- uses: page_items
WITH existing AS (SELECT * FROM forms_control WHERE load_date = DATE '2025-06-30'),
listed AS (
    SELECT study_key, TRY_CAST(item ->> 'formId' AS BIGINT) AS listed_id, arg_max(item, (page_id, item_pos)) AS form
    FROM page_items
    WHERE endpoint = 'forms' AND fetched_at::DATE = DATE '2025-06-30' AND json_type(item, 'formId') LIKE '%BIGINT'
    GROUP BY ALL)
SELECT study_key, form_id, load_date, form_key, form_name, form_type, revision, disabled, date_modified,
       record_count, extraction_status, false AS added
FROM existing
UNION ALL
SELECT study_key, listed_id, DATE '2025-06-30', form ->> 'formKey',
       if(json_exists(form, 'formName'), form ->> 'formName', ''), form ->> 'formType', (form ->> 'revision')::BIGINT,
       if(json_exists(form, 'disabled'), (form ->> 'disabled')::BOOLEAN, false), (form ->> 'dateModified')::TIMESTAMP,
       NULL, 'PENDING', true
FROM listed ANTI JOIN existing ON existing.study_key = listed.study_key AND existing.form_id = listed_id
