-- uses: clean_clinical_bounds
-- One row per record and vital sign or lab: its value before and after the range check.
SELECT row_id, measure, raw_value, cleaned_value
FROM clean_clinical_bounds
    UNPIVOT INCLUDE NULLS (cleaned_value FOR measure IN (COLUMNS(* EXCLUDE (row_id))))
LEFT JOIN (
    SELECT row_id, measure, raw_value
    FROM present_values UNPIVOT (raw_value FOR measure IN (
        bp_systolic, bp_diastolic, heart_rate_bpm, o2_saturation_pct, temperature_f, bmi,
        glucose_mg_dl, creatinine_mg_dl, potassium_meq_l, sodium_meq_l, wbc_k_ul, hemoglobin_g_dl,
        hba1c_pct, lactate_mmol_l, troponin_ng_ml
    ))
) USING (row_id, measure)
