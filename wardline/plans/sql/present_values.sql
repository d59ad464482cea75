-- The raw records with null in place of empty text and NaN. NaN is found as text, because
-- DuckDB drops a comparison with NaN when Parquet statistics seem to rule it out.
SELECT
    row_id, patient_id, age, visit_number, readmitted_30day, days_to_readmission,
    inpatient_mortality, has_pcp, lives_alone, has_transportation, ed_visits_past_6mo,
    nullif(COLUMNS([
        'first_name', 'last_name', 'date_of_birth', 'gender', 'race_ethnicity', 'state', 'zip_code',
        'insurance_type', 'admit_date', 'admit_time', 'discharge_date', 'department', 'admit_type',
        'primary_dx_code', 'primary_dx_description', 'secondary_dx_codes', 'procedure_codes',
        'procedure_descriptions', 'medications', 'attending_provider_id', 'discharge_disposition'
    ]), '') AS '\0',
    try_cast(replace(COLUMNS([
        'length_of_stay_days', 'bp_systolic', 'bp_diastolic', 'heart_rate_bpm', 'o2_saturation_pct',
        'temperature_f', 'bmi', 'total_charges_usd', 'patient_satisfaction_score', 'glucose_mg_dl',
        'creatinine_mg_dl', 'potassium_meq_l', 'sodium_meq_l', 'wbc_k_ul', 'hemoglobin_g_dl',
        'hba1c_pct', 'lactate_mmol_l', 'troponin_ng_ml'
    ])::VARCHAR, 'nan', '') AS DOUBLE) AS '\0'
FROM visits_raw
