-- uses: repaired_records
SELECT row_id, admit_date, discharge_date, length_of_stay_days, age, birth_year
FROM repaired_records
