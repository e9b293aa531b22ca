-- uses: distinct_revisions
WITH standing AS (
    SELECT * FROM generate_series(TIMESTAMP '2023-04-01', TIMESTAMP '2025-07-01', INTERVAL 3 MONTH) cuts(cut)
    JOIN distinct_revisions ON date_created < cut
    QUALIFY row_number() OVER (
        PARTITION BY cut, study_key, record_id ORDER BY date_created DESC, record_revision_id DESC) = 1)
SELECT cut::DATE AS cut_date, study_key, coalesce(record_status, '') AS record_status, count(*) AS record_count
FROM standing WHERE deleted IS NOT TRUE GROUP BY 1, 2, 3
