-- uses: star_patient_ids
SELECT
    encounter_id, found_id AS patient_id, admit_date, discharge_date, length_of_stay_days,
    department, admit_type, primary_dx_code, primary_dx_description, total_charges_usd,
    discharge_disposition,
    coalesce(readmitted_30day, 0) AS readmitted_30day,
    days_to_readmission,
    coalesce(inpatient_mortality, 0) AS inpatient_mortality
FROM star_patient_ids
