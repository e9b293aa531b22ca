-- uses: current_records
WITH RECURSIVE descent AS (
    SELECT record_id, study_key, if(coalesce(parent_record_id, 0) = 0, 'rooted', 'orphaned') AS status,
           record_id AS root_record_id, 0::BIGINT AS depth
    FROM current_records r
    WHERE NOT EXISTS (FROM current_records p WHERE p.study_key = r.study_key AND p.record_id = nullif(r.parent_record_id, 0))
    UNION ALL
    SELECT r.record_id, r.study_key, status, root_record_id, depth + 1
    FROM descent d JOIN current_records r ON r.study_key = d.study_key AND nullif(r.parent_record_id, 0) = d.record_id)
SELECT record_id, study_key, coalesce(status, 'cyclic') AS status, root_record_id, depth
FROM current_records LEFT JOIN descent USING (record_id, study_key)
