-- uses: labelled_visits
SELECT
    month_start,
    count(row_id) AS visits,
    count(*) FILTER (readmitted_30day = 1) AS readmitted,
    avg(readmitted_30day) AS rate,
    (SELECT avg(readmitted_30day) FROM labelled_visits WHERE month(admit_date) = month(month_start))
        AS seasonal_rate
FROM (
    SELECT unnest(generate_series(
        date_trunc('month', min(admit_date)), max(admit_date), INTERVAL 1 MONTH
    ))::DATE AS month_start
    FROM labelled_visits
)
LEFT JOIN labelled_visits ON date_trunc('month', admit_date) = month_start
GROUP BY month_start
