-- uses: clean_visits
SELECT
    row_id,
    max(filled) FILTER (name = 'bp_systolic') AS bp_systolic,
    max(filled) FILTER (name = 'bp_diastolic') AS bp_diastolic,
    max(filled) FILTER (name = 'heart_rate_bpm') AS heart_rate_bpm,
    max(filled) FILTER (name = 'o2_saturation_pct') AS o2_saturation_pct,
    max(filled) FILTER (name = 'temperature_f') AS temperature_f,
    max(filled) FILTER (name = 'bmi') AS bmi,
    max(filled) FILTER (name = 'glucose_mg_dl') AS glucose_mg_dl,
    max(filled) FILTER (name = 'creatinine_mg_dl') AS creatinine_mg_dl,
    max(filled) FILTER (name = 'potassium_meq_l') AS potassium_meq_l,
    max(filled) FILTER (name = 'sodium_meq_l') AS sodium_meq_l,
    max(filled) FILTER (name = 'wbc_k_ul') AS wbc_k_ul,
    max(filled) FILTER (name = 'hemoglobin_g_dl') AS hemoglobin_g_dl,
    max(filled) FILTER (name = 'patient_satisfaction_score') AS patient_satisfaction_score,
    coalesce(string_agg(name, '|' ORDER BY name) FILTER (own IS NULL AND filled IS NOT NULL), '')
        AS filled_columns
FROM (
    SELECT
        row_id, name, own,
        coalesce(
            own,
            if(dx_code IS NULL, NULL, median(own) OVER (PARTITION BY name, dx_code)),
            median(own) OVER (PARTITION BY name)
        ) AS filled
    FROM (SELECT * FROM clean_visits LEFT JOIN dx_catalog ON dx_code = primary_dx_code)
    UNPIVOT INCLUDE NULLS (own FOR name IN (
        bp_systolic, bp_diastolic, heart_rate_bpm, o2_saturation_pct, temperature_f, bmi,
        glucose_mg_dl, creatinine_mg_dl, potassium_meq_l, sodium_meq_l, wbc_k_ul, hemoglobin_g_dl,
        patient_satisfaction_score
    ))
)
GROUP BY row_id
