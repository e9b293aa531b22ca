SELECT ord, study_key, form_id, form_key, row_number() OVER (ORDER BY form_id, ord) AS position,
       ceil(position / 20)::BIGINT AS batch_num, count(*) OVER () AS pending_total
FROM forms_control
WHERE load_date = DATE '2025-06-30' AND disabled = false AND extraction_status IS DISTINCT FROM 'SUCCESS'
