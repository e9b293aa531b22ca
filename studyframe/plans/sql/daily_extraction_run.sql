-- uses: control_of_the_day, pulls_of_the_day
WITH outcomes AS (
    SELECT c.study_key, c.form_id, added, pending, complete, p.record_count
    FROM (SELECT *, disabled = false AND extraction_status IS DISTINCT FROM 'SUCCESS' AS pending FROM control_of_the_day) c
    LEFT JOIN pulls_of_the_day p ON p.study_key = c.study_key AND p.form_id = c.form_id AND pending),
staged AS (SELECT DISTINCT study_key, form_id, record_count FROM outcomes WHERE complete)
SELECT study_key, count(*) AS control_rows, count(*) FILTER (added) AS added_rows,
       count(*) FILTER (complete) AS extracted_rows, count(*) FILTER (NOT complete) AS failed_rows,
       count(*) FILTER (pending AND complete IS NOT TRUE) AS remaining_rows,
       (SELECT coalesce(sum(record_count), 0)::BIGINT FROM staged WHERE staged.study_key = outcomes.study_key)
           AS staged_records
FROM outcomes GROUP BY study_key
