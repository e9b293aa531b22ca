-- uses: record_versions
SELECT * FROM record_versions
QUALIFY date_modified = max(date_modified) OVER (PARTITION BY record_id)
