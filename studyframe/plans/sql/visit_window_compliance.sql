-- uses: distinct_visits
SELECT visit_id, study_key, subject_key, interval_name,
       CASE WHEN start_date IS NULL OR end_date IS NULL THEN 'no_window'
            WHEN visit_date IS NULL AND end_date::DATE < DATE '2025-06-30' THEN 'missed'
            WHEN visit_date IS NULL THEN 'upcoming'
            WHEN visit_date::DATE < start_date::DATE THEN 'early'
            WHEN visit_date::DATE > end_date::DATE THEN 'late' ELSE 'in_window' END AS status,
       CASE status WHEN 'early' THEN visit_date::DATE - start_date::DATE
                   WHEN 'late' THEN visit_date::DATE - end_date::DATE WHEN 'in_window' THEN 0 END AS days_outside,
       visit_date::DATE - due_date::DATE AS days_from_due
FROM distinct_visits WHERE deleted IS NOT TRUE
