-- uses: query_states
WITH comments AS (SELECT annotation_id, unnest(query_comments, recursive := true) FROM query_states),
reopened AS (
    SELECT annotation_id FROM comments earlier JOIN comments later USING (annotation_id)
    WHERE earlier.closed AND later.closed IS NOT TRUE AND coalesce(earlier.sequence, 0) < coalesce(later.sequence, 0))
SELECT study_key, count(*) AS closed_count, count(*) FILTER (annotation_id IN (FROM reopened)) AS reopened_count,
       avg(took) AS mean_hours, quantile_cont(took, 0.5) AS median_hours, quantile_cont(took, 0.9) AS p90_hours
FROM (SELECT *, (epoch_us(latest.date) - epoch_us(date_created)) / 3600e6 AS took FROM query_states)
WHERE state = 'closed' AND took >= 0
GROUP BY study_key
