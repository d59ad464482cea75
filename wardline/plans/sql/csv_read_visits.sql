-- uses: csv_fields
SELECT
    line_id,
    file_name,
    texts[list_position(names, 'patient_id')] AS patient_id,
    texts[list_position(names, 'first_name')] AS first_name,
    texts[list_position(names, 'last_name')] AS last_name,
    texts[list_position(names, 'date_of_birth')] AS date_of_birth,
    ints[list_position(names, 'age')] AS age,
    texts[list_position(names, 'gender')] AS gender,
    texts[list_position(names, 'race_ethnicity')] AS race_ethnicity,
    texts[list_position(names, 'state')] AS state,
    texts[list_position(names, 'zip_code')] AS zip_code,
    texts[list_position(names, 'insurance_type')] AS insurance_type,
    ints[list_position(names, 'visit_number')] AS visit_number,
    texts[list_position(names, 'admit_date')] AS admit_date,
    texts[list_position(names, 'admit_time')] AS admit_time,
    texts[list_position(names, 'discharge_date')] AS discharge_date,
    doubles[list_position(names, 'length_of_stay_days')] AS length_of_stay_days,
    texts[list_position(names, 'department')] AS department,
    texts[list_position(names, 'admit_type')] AS admit_type,
    texts[list_position(names, 'primary_dx_code')] AS primary_dx_code,
    texts[list_position(names, 'primary_dx_description')] AS primary_dx_description,
    texts[list_position(names, 'secondary_dx_codes')] AS secondary_dx_codes,
    texts[list_position(names, 'procedure_codes')] AS procedure_codes,
    texts[list_position(names, 'procedure_descriptions')] AS procedure_descriptions,
    texts[list_position(names, 'medications')] AS medications,
    texts[list_position(names, 'attending_provider_id')] AS attending_provider_id,
    doubles[list_position(names, 'bp_systolic')] AS bp_systolic,
    doubles[list_position(names, 'bp_diastolic')] AS bp_diastolic,
    doubles[list_position(names, 'heart_rate_bpm')] AS heart_rate_bpm,
    doubles[list_position(names, 'o2_saturation_pct')] AS o2_saturation_pct,
    doubles[list_position(names, 'temperature_f')] AS temperature_f,
    doubles[list_position(names, 'bmi')] AS bmi,
    doubles[list_position(names, 'total_charges_usd')] AS total_charges_usd,
    ints[list_position(names, 'readmitted_30day')] AS readmitted_30day,
    ints[list_position(names, 'days_to_readmission')] AS days_to_readmission,
    texts[list_position(names, 'discharge_disposition')] AS discharge_disposition,
    doubles[list_position(names, 'patient_satisfaction_score')] AS patient_satisfaction_score,
    ints[list_position(names, 'inpatient_mortality')] AS inpatient_mortality,
    booleans[list_position(names, 'has_pcp')] AS has_pcp,
    booleans[list_position(names, 'lives_alone')] AS lives_alone,
    booleans[list_position(names, 'has_transportation')] AS has_transportation,
    ints[list_position(names, 'ed_visits_past_6mo')] AS ed_visits_past_6mo,
    doubles[list_position(names, 'glucose_mg_dl')] AS glucose_mg_dl,
    doubles[list_position(names, 'creatinine_mg_dl')] AS creatinine_mg_dl,
    doubles[list_position(names, 'potassium_meq_l')] AS potassium_meq_l,
    doubles[list_position(names, 'sodium_meq_l')] AS sodium_meq_l,
    doubles[list_position(names, 'wbc_k_ul')] AS wbc_k_ul,
    doubles[list_position(names, 'hemoglobin_g_dl')] AS hemoglobin_g_dl,
    doubles[list_position(names, 'hba1c_pct')] AS hba1c_pct,
    doubles[list_position(names, 'lactate_mmol_l')] AS lactate_mmol_l,
    doubles[list_position(names, 'troponin_ng_ml')] AS troponin_ng_ml
FROM csv_fields
WHERE patient_id IS NOT NULL
