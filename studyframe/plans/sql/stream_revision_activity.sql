-- uses: distinct_revisions
SELECT study_key, coalesce(site_id, 0) AS site_id, date_created::DATE AS day, count(*) AS revision_count,
       count(*) FILTER (record_revision = 1) AS new_count, count(*) FILTER (deleted) AS deletion_count,
       max(date_created) AS last_revision_at
FROM distinct_revisions GROUP BY 1, 2, 3
