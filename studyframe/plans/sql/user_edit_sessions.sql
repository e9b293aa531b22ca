-- uses: distinct_revisions
WITH marked AS (
    SELECT *, date_created > lag(date_created) OVER (PARTITION BY study_key, "user" ORDER BY date_created)
                             + INTERVAL 30 MINUTE AS resumes
    FROM distinct_revisions WHERE "user" IS NOT NULL)
SELECT study_key, "user" AS user_login, min(date_created) AS session_start, max(date_created) AS session_end,
       count(*) AS revision_count, count(DISTINCT record_id) AS record_count,
       count(*) FILTER (record_revision > 1) AS edit_count
FROM (SELECT *, count(*) FILTER (resumes) OVER (PARTITION BY study_key, "user" ORDER BY date_created) AS sitting
      FROM marked)
GROUP BY study_key, "user", sitting
