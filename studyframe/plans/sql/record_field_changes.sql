-- uses: record_versions
WITH steps AS (
    SELECT *, lag(payload) OVER (PARTITION BY record_id ORDER BY date_modified) AS earlier
    FROM record_versions WHERE payload IS NOT NULL QUALIFY earlier IS NOT NULL),
touched AS (
    SELECT *, '/' || replace(replace(variable_name, '~', '~0'), '/', '~1') AS pointer
    FROM (SELECT *, unnest(list_distinct(json_keys(earlier) || json_keys(payload))) AS variable_name FROM steps))
SELECT record_id, date_modified, variable_name, study_key, form_key,
       CASE WHEN NOT json_exists(earlier, pointer) THEN 'added'
            WHEN NOT json_exists(payload, pointer) THEN 'removed' ELSE 'changed' END AS change,
       earlier ->> pointer AS old_value, payload ->> pointer AS new_value
FROM touched
WHERE change <> 'changed'
   OR (SELECT list((fullkey, type, atom::VARCHAR) ORDER BY fullkey) FROM json_tree(earlier -> pointer))
      IS DISTINCT FROM (SELECT list((fullkey, type, atom::VARCHAR) ORDER BY fullkey) FROM json_tree(payload -> pointer))
