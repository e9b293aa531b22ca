-- uses: query_states
SELECT annotation_id, study_key, subject_key, record_id, variable, description, len(query_comments) AS comment_count,
       latest.annotation_status AS last_status, latest.user AS last_user, latest.date AS last_date
FROM query_states WHERE state = 'open'
