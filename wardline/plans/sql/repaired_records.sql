-- uses: parsed_records
-- Every record after all value rules, repeats included.
SELECT
    row_id,
    CASE WHEN derived_age BETWEEN 0 AND 120 THEN derived_age::INT END AS age,
    CASE
        WHEN trimmed_gender IN ('Male', 'male', 'MALE', 'M') THEN 'Male'
        WHEN trimmed_gender IN ('Female', 'female', 'FEMALE', 'F') THEN 'Female'
        WHEN trimmed_gender = 'Non-binary' THEN 'Non-binary'
        ELSE 'Unknown'
    END AS gender,
    race_ethnicity,
    state,
    CASE WHEN regexp_full_match(trimmed_zip_code, '\d{0,5}')
        THEN lpad(trimmed_zip_code, 5, '0')[:3] END AS zip_code,
    CASE
        WHEN trimmed_insurance_type IN (
            'Medcare', 'medcare', 'Medicre', 'medicre', 'Medicar', 'medicar', 'medicare', 'MEDICARE'
        ) THEN 'Medicare'
        ELSE trimmed_insurance_type
    END AS insurance_type,
    visit_number,
    valid_admit_date AS admit_date,
    admit_time,
    valid_discharge_date AS discharge_date,
    CASE WHEN valid_discharge_date >= valid_admit_date
        THEN (valid_discharge_date - valid_admit_date)::INT END AS length_of_stay_days,
    CASE
        WHEN trimmed_department IN (
            'Emergancy', 'emergancy', 'Emrgency', 'emrgency', 'emergency', 'EMERGENCY', 'ER'
        ) THEN 'Emergency'
        WHEN trimmed_department IN (
            'Cardio', 'cardio', 'Cardiolgy', 'cardiolgy', 'CARDIOLOGY', 'cardiology'
        ) THEN 'Cardiology'
        ELSE trimmed_department
    END AS department,
    admit_type, primary_dx_code, primary_dx_description, secondary_dx_codes, procedure_codes,
    procedure_descriptions, medications, attending_provider_id,
    CASE WHEN bp_systolic BETWEEN 50 AND 300 THEN bp_systolic END AS bp_systolic,
    CASE WHEN bp_diastolic BETWEEN 20 AND 200 THEN bp_diastolic END AS bp_diastolic,
    CASE WHEN heart_rate_bpm BETWEEN 20 AND 300 THEN heart_rate_bpm END AS heart_rate_bpm,
    CASE WHEN o2_saturation_pct BETWEEN 50 AND 100 THEN o2_saturation_pct END AS o2_saturation_pct,
    CASE WHEN temperature_f BETWEEN 90 AND 108 THEN temperature_f END AS temperature_f,
    CASE WHEN bmi BETWEEN 10 AND 80 THEN bmi END AS bmi,
    CASE WHEN abs(total_charges_usd) <= 1e7 THEN abs(total_charges_usd) END AS total_charges_usd,
    CASE WHEN died AND readmitted_30day = 1 THEN 0 ELSE readmitted_30day END AS readmitted_30day,
    CASE
        WHEN readmitted_30day = 0 THEN NULL
        WHEN readmitted_30day = 1 AND (died OR NOT in_window) THEN NULL
        ELSE days_to_readmission
    END AS days_to_readmission,
    CASE WHEN discharge_disposition IN (
        'Home', 'Skilled Nursing Facility', 'Home Health', 'AMA', 'Expired', 'Rehab', 'Transfer',
        'Hospice', 'Long-term Acute Care'
    ) THEN if(died, 'Expired', discharge_disposition) END AS discharge_disposition,
    CASE WHEN patient_satisfaction_score BETWEEN 1 AND 10
        THEN patient_satisfaction_score END AS patient_satisfaction_score,
    inpatient_mortality, has_pcp, lives_alone, has_transportation,
    CASE WHEN ed_visits_past_6mo BETWEEN 0 AND 20 THEN ed_visits_past_6mo END AS ed_visits_past_6mo,
    CASE WHEN glucose_mg_dl BETWEEN 20 AND 800 THEN glucose_mg_dl END AS glucose_mg_dl,
    CASE WHEN creatinine_mg_dl BETWEEN 0.1 AND 20 THEN creatinine_mg_dl END AS creatinine_mg_dl,
    CASE WHEN potassium_meq_l BETWEEN 1.5 AND 9 THEN potassium_meq_l END AS potassium_meq_l,
    CASE WHEN sodium_meq_l BETWEEN 100 AND 180 THEN sodium_meq_l END AS sodium_meq_l,
    CASE WHEN wbc_k_ul BETWEEN 0.5 AND 100 THEN wbc_k_ul END AS wbc_k_ul,
    CASE WHEN hemoglobin_g_dl BETWEEN 3 AND 22 THEN hemoglobin_g_dl END AS hemoglobin_g_dl,
    CASE WHEN hba1c_pct BETWEEN 3 AND 20 THEN hba1c_pct END AS hba1c_pct,
    CASE WHEN lactate_mmol_l BETWEEN 0.2 AND 30 THEN lactate_mmol_l END AS lactate_mmol_l,
    CASE WHEN troponin_ng_ml BETWEEN 0 AND 50 THEN troponin_ng_ml END AS troponin_ng_ml,
    year(valid_date_of_birth)::INT AS birth_year,
    if(parsed.total_charges_usd < 0, 1, 0) AS charge_sign_corrected,
    if(parsed.readmitted_30day = 1 AND NOT died AND NOT in_window, 1, 0) AS readmission_days_missing,
    sha256(patient_id)[:12] AS research_id
FROM (
    SELECT
        *,
        coalesce(round((valid_admit_date - valid_date_of_birth) / 365.25), age) AS derived_age,
        coalesce(inpatient_mortality = 1, false) AS died,
        coalesce(days_to_readmission BETWEEN 1 AND 30, false) AS in_window
    FROM parsed_records
) AS parsed
