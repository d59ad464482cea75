-- uses: repaired_records
SELECT *
FROM repaired_records
WHERE row_id IN (SELECT min(row_id) FROM present_values GROUP BY patient_id, admit_date)
