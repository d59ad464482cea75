-- uses: clean_visits
SELECT
    n::INT AS days_to_readmission,
    count(row_id) AS visits,
    visits / nullif(sum(visits) OVER (), 0) AS share,
    sum(visits) OVER (ORDER BY n) / nullif(sum(visits) OVER (), 0) AS cumulative_share
FROM generate_series(1, 30) AS days (n)
LEFT JOIN clean_visits AS v ON v.days_to_readmission = n AND readmitted_30day = 1
GROUP BY n
