-- uses: first_subjects, live_records, query_states
WITH things AS (
    SELECT study_key, subject_key, 'subject' AS kind, NULL AS state FROM first_subjects
    UNION ALL SELECT study_key, subject_key, 'record', record_status FROM live_records
    UNION ALL SELECT study_key, subject_key, 'query', state FROM query_states),
sites AS (
    SELECT study_key, site_id, count(*) FILTER (kind = 'subject') AS subject_count,
           count(*) FILTER (kind = 'record') AS record_count, count(*) FILTER (kind = 'query') AS query_count,
           count(*) FILTER (kind = 'query' AND state = 'open') AS open_count,
           count(*) FILTER (kind = 'record' AND state = 'Record Complete') / nullif(record_count, 0) AS complete_share,
           100 * query_count / nullif(record_count, 0) AS queries_per_100
    FROM things JOIN first_subjects USING (study_key, subject_key) GROUP BY study_key, site_id)
SELECT *, 1 + (SELECT count(*) FROM sites o WHERE o.study_key = s.study_key AND o.open_count > s.open_count) AS open_rank
FROM sites s
