WITH forms AS (FROM forms_control QUALIFY ord = max(ord) OVER (PARTITION BY study_key, load_date, form_id))
SELECT study_key, load_date, 'all' AS measure, '' AS form_type, count(*) AS form_count FROM forms GROUP BY 1, 2
UNION ALL SELECT study_key, load_date, 'enabled', '', count(*) FILTER (NOT disabled) FROM forms GROUP BY 1, 2
UNION ALL SELECT study_key, load_date, 'disabled', '', count(*) FILTER (disabled) FROM forms GROUP BY 1, 2
UNION ALL SELECT study_key, load_date, 'enabled_by_type', form_type, count(*) FROM forms
WHERE NOT disabled AND form_type IS NOT NULL GROUP BY 1, 2, 4
