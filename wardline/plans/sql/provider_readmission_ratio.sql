-- uses: labelled_visits, readmission_risk_score
SELECT
    attending_provider_id,
    count(*) AS visits,
    count(DISTINCT research_id) AS patients,
    count(*) FILTER (readmitted_30day = 1) AS readmitted,
    sum(risk) AS expected,
    readmitted / expected AS readmission_ratio
FROM labelled_visits JOIN readmission_risk_score USING (row_id)
GROUP BY attending_provider_id
