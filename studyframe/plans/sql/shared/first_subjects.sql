SELECT * FROM study_subjects
QUALIFY row_number() OVER (PARTITION BY study_key, subject_key ORDER BY ord, subject_id) = 1
