-- uses: repaired_records
SELECT row_id, department, gender, insurance_type FROM repaired_records
