-- uses: current_records
SELECT * FROM current_records WHERE deleted IS NOT TRUE
