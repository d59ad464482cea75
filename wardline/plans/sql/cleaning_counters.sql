-- uses: clean_visits, dedupe_visits, measure_values
SELECT 'empty_strings' AS counter, count(*) FILTER (cell = '') AS affected
FROM (SELECT COLUMNS(* EXCLUDE (received_at))::VARCHAR FROM visits_raw)
    UNPIVOT (cell FOR name IN (COLUMNS(*)))
UNION ALL
SELECT 'exact_duplicates', coalesce(sum(exact_repeats), 0)::BIGINT FROM dedupe_visits
UNION ALL
SELECT 'key_duplicates', coalesce(sum(other_repeats), 0)::BIGINT FROM dedupe_visits
UNION ALL
SELECT measure, count(raw_value) - count(cleaned_value)
FROM measure_values SEMI JOIN clean_visits USING (row_id)
GROUP BY measure
UNION ALL
SELECT counter, affected
FROM (
    SELECT
        count(*) FILTER (c.discharge_date < c.admit_date) AS negative_stay,
        count(coalesce(r.valid_admit_date - r.valid_date_of_birth, r.age)) - count(c.age)
            AS implausible_age,
        count(*) FILTER (r.total_charges_usd < 0) AS negative_charge,
        count(r.total_charges_usd) - count(c.total_charges_usd) AS extreme_charge,
        count(r.patient_satisfaction_score) - count(c.patient_satisfaction_score)
            AS invalid_satisfaction,
        count(*) - count(c.zip_code) AS invalid_zip,
        count(*) FILTER (r.ed_visits_past_6mo < 0) AS negative_ed_visits,
        count(*) FILTER (r.ed_visits_past_6mo > 20) AS excessive_ed_visits,
        count(r.days_to_readmission) FILTER (r.readmitted_30day = 0) AS spurious_days,
        count(r.discharge_disposition) - count(c.discharge_disposition) AS invalid_disposition,
        count(*) FILTER (r.readmitted_30day <> c.readmitted_30day) AS dead_readmitted,
        count(*) FILTER (r.discharge_disposition <> c.discharge_disposition) AS dead_disposition,
        count(*) FILTER (c.readmitted_30day = 1 AND r.days_to_readmission > 30) AS days_over_30,
        count(*) FILTER (c.readmitted_30day = 1 AND r.days_to_readmission < 1) AS days_under_1,
        count(*) FILTER (c.readmission_days_missing = 1) AS days_missing
    FROM clean_visits AS c JOIN parsed_records AS r USING (row_id)
) UNPIVOT (affected FOR counter IN (COLUMNS(*)))
