-- uses: published_items
SELECT endpoint, study_key, entity_id, row_number() OVER (PARTITION BY endpoint, study_key ORDER BY ord) AS listing_no,
       version_time, page_id, version_count
FROM published_items
