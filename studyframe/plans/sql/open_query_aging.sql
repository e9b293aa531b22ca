-- uses: query_states, first_subjects
SELECT study_key, coalesce(site_id, 0) AS site_id,
       CASE WHEN days > 365 THEN '366+' WHEN days > 90 THEN '91-365' WHEN days > 30 THEN '31-90' ELSE '0-30' END AS age_band,
       count(*) AS query_count, count(DISTINCT subject_key) AS subject_count, max(days) AS oldest_days
FROM (SELECT *, DATE '2025-06-30' - date_created::DATE AS days FROM query_states WHERE state = 'open')
LEFT JOIN first_subjects USING (study_key, subject_key)
GROUP BY 1, 2, 3
