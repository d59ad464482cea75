-- uses: clean_visits
SELECT
    issue_type,
    count(l.row_id) AS reported,
    count(l.row_id) - count(r.row_id) AS unknown_row,
    count(r.row_id) - count(c.row_id) AS dropped,
    count(c.row_id) FILTER (CASE issue_type
        WHEN 'negative_charge' THEN c.charge_sign_corrected = 1
        WHEN 'charge_data_entry_error' THEN c.total_charges_usd IS NULL
        WHEN 'invalid_satisfaction_score' THEN c.patient_satisfaction_score IS NULL
        WHEN 'invalid_zip' THEN c.zip_code IS NULL
        WHEN 'invalid_dob' THEN c.birth_year IS NULL
        ELSE c.length_of_stay_days IS NULL
    END) AS caught,
    count(c.row_id) - caught AS missed
FROM unnest([
    'negative_charge', 'charge_data_entry_error', 'invalid_satisfaction_score', 'invalid_zip',
    'invalid_dob', 'discharge_before_admit', 'swapped_dates'
]) AS checked (issue_type)
LEFT JOIN (SELECT DISTINCT issue_type, row_id FROM issue_ledger) AS l USING (issue_type)
LEFT JOIN visits_raw AS r ON r.row_id = l.row_id
LEFT JOIN clean_visits AS c ON c.row_id = l.row_id
GROUP BY issue_type
