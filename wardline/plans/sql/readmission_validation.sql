-- uses: next_visits
SELECT
    count(*) FILTER (hit) AS true_positive,
    count(*) FILTER (returned AND readmitted_30day = 0) AS false_positive,
    count(*) FILTER (NOT returned AND readmitted_30day = 1) AS false_negative,
    count(*) FILTER (NOT returned AND readmitted_30day = 0) AS true_negative,
    count(*) FILTER (coalesce(readmitted_30day, 2) NOT IN (0, 1)) AS unlabelled,
    count(*) FILTER (hit AND gap = days_to_readmission) AS gap_exact,
    count(*) FILTER (hit AND abs(gap - days_to_readmission) IN (1, 2)) AS gap_near,
    count(*) FILTER (hit AND abs(gap - days_to_readmission) > 2) AS gap_far,
    count(*) FILTER (hit AND days_to_readmission IS NULL) AS gap_unknown
FROM (SELECT *, returned AND readmitted_30day = 1 AS hit FROM next_visits)
