-- uses: star_rows
SELECT encounter_id, bp_systolic, bp_diastolic, o2_saturation_pct, bmi, creatinine_mg_dl, hba1c_pct
FROM star_rows
