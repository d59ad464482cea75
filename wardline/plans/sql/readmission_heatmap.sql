-- uses: labelled_visits
SELECT
    department,
    count(*) AS visits,
    avg(readmitted_30day) FILTER (age <= 17) AS rate_0_17,
    avg(readmitted_30day) FILTER (age BETWEEN 18 AND 39) AS rate_18_39,
    avg(readmitted_30day) FILTER (age BETWEEN 40 AND 59) AS rate_40_59,
    avg(readmitted_30day) FILTER (age BETWEEN 60 AND 84) AS rate_60_84,
    avg(readmitted_30day) FILTER (age >= 85) AS rate_85_plus,
    avg(readmitted_30day) FILTER (age IS NULL) AS rate_unknown
FROM labelled_visits
GROUP BY department
