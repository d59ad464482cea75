-- uses: clean_visits
SELECT
    dx_code,
    m::INT AS admit_month,
    CASE
        WHEN NOT seasonal THEN 1
        WHEN m IN peak_months THEN 1.8
        WHEN (m % 12 + 1) IN peak_months OR (m - 1) IN peak_months THEN 1.3
        ELSE 0.6
    END::DOUBLE AS weight,
    weight / sum(weight) OVER (PARTITION BY m) AS expected_share,
    coalesce(admitted, 0) AS visits,
    visits / sum(admitted) OVER (PARTITION BY m) AS observed_share
FROM (SELECT *, unnest(generate_series(1, 12)) AS m FROM dx_catalog)
LEFT JOIN (
    SELECT primary_dx_code AS dx_code, month(admit_date) AS m, count(*) AS admitted
    FROM clean_visits
    GROUP BY ALL
) USING (dx_code, m)
