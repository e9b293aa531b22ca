WITH successes AS (SELECT study_key, form_id, load_date FROM forms_control WHERE extraction_status = 'SUCCESS'),
failures AS (
    SELECT f.*, (SELECT min(s.load_date) FROM successes s
                 WHERE s.study_key = f.study_key AND s.form_id = f.form_id AND s.load_date >= f.load_date) AS recovered_on
    FROM forms_control f WHERE extraction_status = 'FAILED')
SELECT study_key, form_id, min(load_date) AS first_failed, max(load_date) AS last_failed,
       count(DISTINCT load_date) AS failed_days, recovered_on, last(error_message ORDER BY load_date, ord) AS last_error
FROM failures WHERE recovered_on IS DISTINCT FROM load_date
GROUP BY study_key, form_id, recovered_on
