-- uses: repaired_records
SELECT
    row_id, total_charges_usd, charge_sign_corrected, patient_satisfaction_score, ed_visits_past_6mo
FROM repaired_records
