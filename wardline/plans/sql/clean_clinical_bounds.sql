-- uses: repaired_records
SELECT
    row_id, bp_systolic, bp_diastolic, heart_rate_bpm, o2_saturation_pct, temperature_f, bmi,
    glucose_mg_dl, creatinine_mg_dl, potassium_meq_l, sodium_meq_l, wbc_k_ul, hemoglobin_g_dl,
    hba1c_pct, lactate_mmol_l, troponin_ng_ml
FROM repaired_records
