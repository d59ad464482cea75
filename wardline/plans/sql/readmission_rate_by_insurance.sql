-- uses: labelled_visits
SELECT
    *,
    rate / nullif((
        SELECT avg(readmitted_30day) FROM labelled_visits AS other
        WHERE other.insurance_type IS DISTINCT FROM payer.insurance_type
    ), 0) AS relative_risk
FROM (
    SELECT
        insurance_type,
        count(*) AS visits,
        count(DISTINCT research_id) AS patients,
        count(*) FILTER (readmitted_30day = 1) AS readmitted,
        readmitted / visits AS rate
    FROM labelled_visits
    GROUP BY insurance_type
) AS payer
