SELECT * REPLACE (TRY_CAST(body AS JSON) AS body) FROM api_pages
WHERE http_status = 200 AND json_type(TRY_CAST(body AS JSON)) = 'OBJECT'
