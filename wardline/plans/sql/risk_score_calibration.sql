-- uses: readmission_risk_score, mortality_risk_score
SELECT
    score_name,
    round(100 * risk)::INT AS risk_points,
    count(*) AS visits,
    count(*) FILTER (outcome = 1) AS positives,
    positives / visits AS observed_rate
FROM (
    SELECT 'readmission' AS score_name, risk, readmitted_30day AS outcome
    FROM readmission_risk_score JOIN clean_visits USING (row_id)
    UNION ALL
    SELECT 'mortality', risk, inpatient_mortality
    FROM mortality_risk_score JOIN clean_visits USING (row_id)
)
WHERE outcome IN (0, 1)
GROUP BY score_name, risk_points
