-- uses: warehouse_rows
WITH verdicts AS (
    SELECT
        table_name,
        regexp_full_match(research_id, '[0-9a-f]{12}') AS research_id,
        gender IN ('Male', 'Female', 'Non-binary', 'Unknown') AS gender,
        regexp_full_match(zip_code, '\d{3}') AS zip_code,
        w.discharge_date >= coalesce(admit_date, w.discharge_date) AS discharge_date,
        length_of_stay_days = coalesce(w.discharge_date - admit_date, length_of_stay_days)
            AS length_of_stay_days,
        age BETWEEN 0 AND 120 AS age,
        total_charges_usd BETWEEN 0 AND 1e7 AS total_charges_usd,
        charge_sign_corrected IN (0, 1) AS charge_sign_corrected,
        discharge_disposition IN (
            'Home', 'Skilled Nursing Facility', 'Home Health', 'AMA', 'Expired', 'Rehab',
            'Transfer', 'Hospice', 'Long-term Acute Care'
        ) AS discharge_disposition,
        patient_satisfaction_score BETWEEN 1 AND 10 AS patient_satisfaction_score,
        bp_systolic BETWEEN 50 AND 300 AS bp_systolic,
        bp_diastolic BETWEEN 20 AND 200 AS bp_diastolic,
        heart_rate_bpm BETWEEN 20 AND 300 AS heart_rate_bpm,
        o2_saturation_pct BETWEEN 50 AND 100 AS o2_saturation_pct,
        temperature_f BETWEEN 90 AND 108 AS temperature_f,
        bmi BETWEEN 10 AND 80 AS bmi,
        glucose_mg_dl BETWEEN 20 AND 800 AS glucose_mg_dl,
        creatinine_mg_dl BETWEEN 0.1 AND 20 AS creatinine_mg_dl,
        potassium_meq_l BETWEEN 1.5 AND 9 AS potassium_meq_l,
        sodium_meq_l BETWEEN 100 AND 180 AS sodium_meq_l,
        wbc_k_ul BETWEEN 0.5 AND 100 AS wbc_k_ul,
        hemoglobin_g_dl BETWEEN 3 AND 22 AS hemoglobin_g_dl,
        hba1c_pct BETWEEN 3 AND 20 AS hba1c_pct,
        lactate_mmol_l BETWEEN 0.2 AND 30 AS lactate_mmol_l,
        troponin_ng_ml BETWEEN 0 AND 50 AS troponin_ng_ml,
        w.readmitted_30day IN (0, if(w.inpatient_mortality = 1, 0, 1)) AS readmitted_30day,
        w.days_to_readmission BETWEEN 1 AND if(w.readmitted_30day <> 1, 0, 30)
            AS days_to_readmission,
        readmission_days_missing
            = if(w.readmitted_30day = 1 AND w.days_to_readmission IS NULL, 1, 0)
            AS readmission_days_missing,
        w.inpatient_mortality IN (0, 1) AS inpatient_mortality,
        ed_visits_past_6mo BETWEEN 0 AND 20 AS ed_visits_past_6mo
    FROM warehouse_rows AS w
)
SELECT table_name, column_name, count(*) AS checked, count(*) FILTER (NOT passed) AS violations
FROM verdicts UNPIVOT (passed FOR column_name IN (COLUMNS(* EXCLUDE (table_name))))
GROUP BY table_name, column_name
