-- uses: live_records
WITH contents AS (
    SELECT record_id, list((node.fullkey, node.type, node.atom::VARCHAR) ORDER BY node.fullkey) AS content
    FROM live_records, json_tree(payload) node
    WHERE subject_key IS NOT NULL AND len(json_keys(payload)) > 0 GROUP BY record_id)
SELECT record_id, study_key, subject_key, form_id,
       arg_min(record_id, (date_created, record_id)) OVER same AS original_record_id, count(*) OVER same AS group_size
FROM live_records JOIN contents USING (record_id)
WINDOW same AS (PARTITION BY study_key, subject_key, form_id, coalesce(visit_id, 0), content)
QUALIFY record_id <> original_record_id
