SELECT DISTINCT * FROM subject_visits
