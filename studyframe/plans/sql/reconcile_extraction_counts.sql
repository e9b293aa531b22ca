-- uses: live_records
SELECT study_key, form_id, load_date, record_count AS reported_count, coalesce(held, 0) AS held_count,
       held_count - coalesce(record_count, 0) AS difference
FROM (FROM forms_control WHERE extraction_status = 'SUCCESS'
      QUALIFY row_number() OVER (PARTITION BY study_key, form_id ORDER BY load_date DESC, ord DESC) = 1)
FULL JOIN (SELECT study_key, form_id, count(*) AS held FROM live_records GROUP BY ALL) USING (study_key, form_id)
WHERE difference <> 0
