WITH bodies AS (SELECT page_id, TRY_CAST(body AS JSON) AS envelope FROM api_pages),
opened AS (
    SELECT page_id,
           coalesce(envelope ->> '$.metadata.status', '') AS status,
           coalesce(envelope ->> '$.metadata.error.code', '') AS error_code,
           coalesce(envelope ->> '$.metadata.error.message', '') AS error_message,
           coalesce((envelope ->> '$.pagination.currentPage')::BIGINT, 0) AS current_page,
           coalesce((envelope ->> '$.pagination.totalPages')::BIGINT, 0) AS total_pages,
           coalesce((envelope ->> '$.pagination.totalElements')::BIGINT, 0) AS total_elements,
           coalesce(json_array_length(envelope, '$.data'), 0)::BIGINT AS item_count
    FROM bodies WHERE json_type(envelope) = 'OBJECT')
SELECT page_id, pull_id, study_key, endpoint,
       CASE WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
            WHEN status IS NULL THEN 'malformed' ELSE 'ok' END AS outcome,
       opened.* EXCLUDE (page_id)
FROM api_pages LEFT JOIN opened USING (page_id)
