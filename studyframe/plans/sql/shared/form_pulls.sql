-- uses: readable_pages, page_items
-- The pulls of single forms, with their numbers of live records and payload values.
WITH copies AS (
    SELECT pull_id, page_no, page_id, (body ->> '$.pagination.totalPages')::BIGINT AS total_pages
    FROM readable_pages WHERE form_id IS NOT NULL
    QUALIFY page_id = max(page_id) OVER (PARTITION BY pull_id, page_no)),
pulls AS (
    SELECT pull_id, study_key, form_id, min(fetched_at) AS started_at, max(fetched_at) AS ended_at
    FROM api_pages WHERE endpoint = 'records' AND form_id IS NOT NULL GROUP BY ALL),
needed AS (
    SELECT pulls.*, unnest(range(greatest(total_pages, 1))) AS page_no
    FROM pulls LEFT JOIN copies ON copies.pull_id = pulls.pull_id AND copies.page_no = 0),
live AS (
    SELECT page_id, coalesce(len(json_keys(coalesce(item -> 'recordData', item -> 'record_data'))), 0) AS held
    FROM page_items
    WHERE json_type(item) = 'OBJECT' AND NOT CASE
        WHEN json_type(item, 'deleted') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (item ->> 'deleted')::DOUBLE <> 0
        ELSE regexp_full_match(lower(coalesce(item ->> 'deleted', '')), '\s*(true|1|yes|y|t)\s*') END)
SELECT pull_id, study_key, form_id, started_at, ended_at, bool_and(page_id IS NOT NULL) AS complete,
       count(held) AS record_count, coalesce(sum(held), 0)::BIGINT AS value_count
FROM needed LEFT JOIN copies USING (pull_id, page_no) LEFT JOIN live USING (page_id)
GROUP BY ALL
