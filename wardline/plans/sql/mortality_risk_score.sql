-- uses: rated_visits
SELECT
    row_id,
    severity,
    least(
        0.25,
        0.01 + if(age > 70, 0.02, 0) + if(age > 85, 0.04, 0)
            + CASE severity
                WHEN 'medium' THEN 0.01 WHEN 'high' THEN 0.04 WHEN 'critical' THEN 0.10 ELSE 0 END
            + if(department = 'ICU', 0.05, 0)
    )::DOUBLE AS risk
FROM rated_visits
