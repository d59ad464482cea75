-- uses: repaired_records
SELECT row_id, research_id, zip_code FROM repaired_records
