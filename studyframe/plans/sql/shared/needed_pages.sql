-- uses: readable_pages
-- Each page that a pull needs, with the id of its last readable copy or null.
WITH copies AS (
    SELECT pull_id, page_no, page_id, (body ->> '$.pagination.totalPages')::BIGINT AS total_pages
    FROM readable_pages QUALIFY page_id = max(page_id) OVER (PARTITION BY pull_id, page_no)),
pulls AS (
    SELECT pull_id, max(study_key) AS study_key, max(endpoint) AS endpoint, max(form_id) AS form_id
    FROM api_pages GROUP BY pull_id),
needed AS (
    SELECT pulls.*, unnest(range(greatest(total_pages, 1))) AS page_no
    FROM pulls LEFT JOIN copies ON copies.pull_id = pulls.pull_id AND copies.page_no = 0)
SELECT needed.*, page_id, bool_and(page_id IS NOT NULL) OVER (PARTITION BY needed.pull_id) AS complete
FROM needed LEFT JOIN copies USING (pull_id, page_no)
