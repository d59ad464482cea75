-- uses: first_demographics
SELECT
    row_number() OVER (ORDER BY row_id) AS encounter_id,
    research_id, admit_date, discharge_date, length_of_stay_days, age, department, insurance_type,
    total_charges_usd, charge_sign_corrected, discharge_disposition, patient_satisfaction_score,
    p.gender, p.birth_year, p.zip_code,
    bp_systolic, bp_diastolic, heart_rate_bpm, o2_saturation_pct, temperature_f, bmi,
    glucose_mg_dl, creatinine_mg_dl, potassium_meq_l, sodium_meq_l, wbc_k_ul, hemoglobin_g_dl,
    hba1c_pct, lactate_mmol_l, troponin_ng_ml,
    readmitted_30day, days_to_readmission, readmission_days_missing, inpatient_mortality,
    ed_visits_past_6mo
FROM clean_visits JOIN first_demographics AS p USING (research_id)
