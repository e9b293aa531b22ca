-- uses: needed_pages
SELECT pull_id, study_key, endpoint, form_id, min(page_no) AS first_page, max(page_no) AS last_page
FROM (SELECT *, page_no - row_number() OVER (PARTITION BY pull_id ORDER BY page_no) AS run
      FROM needed_pages WHERE page_id IS NULL)
GROUP BY pull_id, study_key, endpoint, form_id, run
