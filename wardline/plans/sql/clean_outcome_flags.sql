-- uses: repaired_records
SELECT
    row_id, readmitted_30day, days_to_readmission, readmission_days_missing, inpatient_mortality,
    discharge_disposition
FROM repaired_records
