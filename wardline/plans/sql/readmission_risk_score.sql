-- uses: rated_visits
SELECT
    row_id,
    severity,
    least(
        0.60,
        0.08 + if(age > 65, 0.06, 0) + if(age > 80, 0.05, 0)
            + CASE severity
                WHEN 'medium' THEN 0.03 WHEN 'high' THEN 0.08 WHEN 'critical' THEN 0.12 ELSE 0 END
            + if(high_risk, 0.08, 0)
            + CASE insurance_type WHEN 'Uninsured' THEN 0.10 WHEN 'Medicaid' THEN 0.05 ELSE 0 END
            + if(length_of_stay_days < 2, 0.04, 0) + if(length_of_stay_days > 14, 0.06, 0)
            + if(NOT has_pcp, 0.05, 0)
    )::DOUBLE AS risk
FROM rated_visits
