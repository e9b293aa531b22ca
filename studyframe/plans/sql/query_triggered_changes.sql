-- uses: distinct_revisions
WITH pairs AS (
    SELECT annotation_id, study_key, record_id, record_revision_id AS id, record_status, reason_for_change,
           (epoch_us(r.date_created) - epoch_us(q.date_created)) / 3600e6 AS later
    FROM data_queries q JOIN distinct_revisions r USING (study_key, record_id))
SELECT annotation_id, study_key, record_id,
       last(id ORDER BY later, id) FILTER (later <= 0) AS before_revision_id,
       last(record_status ORDER BY later, id) FILTER (later <= 0) AS status_before,
       first(id ORDER BY later, id) FILTER (later > 0 AND later <= 720) AS after_revision_id,
       first(reason_for_change ORDER BY later, id) FILTER (later > 0 AND later <= 720) AS reason_for_change,
       min(later) FILTER (later > 0 AND later <= 720) AS hours_to_change
FROM pairs GROUP BY annotation_id, study_key, record_id
