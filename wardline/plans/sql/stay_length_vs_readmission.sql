-- uses: labelled_visits
SELECT
    readmitted_30day,
    count(*) AS visits,
    avg(length_of_stay_days) AS mean_stay,
    quantile_cont(length_of_stay_days::DOUBLE, 0.5) AS median_stay,
    quantile_cont(length_of_stay_days::DOUBLE, 0.9) AS p90_stay,
    (SELECT nullif(corr(length_of_stay_days, readmitted_30day), 'NaN') FROM labelled_visits)
        AS correlation
FROM labelled_visits
WHERE length_of_stay_days IS NOT NULL
GROUP BY readmitted_30day
