WITH threads AS (SELECT DISTINCT * FROM data_queries),
comments AS (
    SELECT annotation_id, unnest(query_comments) AS latest, generate_subscripts(query_comments, 1) AS place
    FROM threads),
last_comments AS (
    SELECT * FROM comments
    QUALIFY row_number() OVER (PARTITION BY annotation_id ORDER BY coalesce(latest.sequence, 0) DESC, place) = 1)
SELECT threads.*, latest,
       CASE WHEN place IS NULL THEN 'unknown' WHEN latest.closed THEN 'closed' ELSE 'open' END AS state
FROM threads LEFT JOIN last_comments USING (annotation_id)
