-- uses: first_subjects
WITH people AS (
    SELECT study_key, site_id AS home, date_trunc('month', enrollment_start_date)::TIMESTAMP AS joined
    FROM first_subjects WHERE deleted IS NOT TRUE AND enrollment_start_date IS NOT NULL),
spans AS (
    SELECT study_key, home AS site_id, min(joined) AS opened, max(max(joined)) OVER (PARTITION BY study_key) AS latest
    FROM people GROUP BY study_key, home),
calendar AS (SELECT *, unnest(generate_series(opened, latest, INTERVAL 1 MONTH))::DATE AS month FROM spans)
SELECT study_key, site_id, month, count(*) FILTER (home = site_id AND joined = month) AS enrolled,
       count(*) FILTER (home = site_id) AS site_total, count(*) AS study_total
FROM calendar JOIN people USING (study_key) WHERE joined <= month GROUP BY ALL
