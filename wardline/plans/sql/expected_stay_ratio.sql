-- uses: rated_visits
SELECT
    department,
    severity,
    count(*) AS visits,
    sum(length_of_stay_days)::BIGINT AS observed_days,
    sum(CASE severity
        WHEN 'low' THEN 2.5 WHEN 'medium' THEN 4 WHEN 'high' THEN 7 WHEN 'critical' THEN 12 ELSE 3.5
    END)::DOUBLE AS expected_days,
    observed_days / expected_days AS stay_ratio
FROM rated_visits
WHERE length_of_stay_days IS NOT NULL
GROUP BY department, severity
