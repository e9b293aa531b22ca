-- Each version of each record once; payload is null unless record_data is a JSON object.
SELECT DISTINCT ON (record_id, date_modified) *,
       CASE WHEN json_type(TRY_CAST(record_data AS JSON)) = 'OBJECT' THEN record_data END AS payload
FROM form_records
