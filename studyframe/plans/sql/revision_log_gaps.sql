-- uses: distinct_revisions
SELECT study_key, record_id, count(*) AS revision_count, max(record_revision) AS max_revision,
       greatest(max_revision, 0) - count(DISTINCT record_revision) FILTER (record_revision >= 1) AS missing_count,
       count(*) - count(DISTINCT record_revision) AS repeated_count,
       count(*) FILTER (date_created < earlier) AS backwards_count
FROM (SELECT *, lag(date_created) OVER (
          PARTITION BY study_key, record_id ORDER BY record_revision, record_revision_id) AS earlier
      FROM distinct_revisions)
GROUP BY study_key, record_id
HAVING greatest(missing_count, repeated_count, backwards_count) > 0
