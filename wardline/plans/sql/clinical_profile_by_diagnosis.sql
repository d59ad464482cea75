-- uses: clean_visits, measure_values
SELECT
    dx_code,
    measure,
    count(*) AS visits,
    count(cleaned_value) AS measured,
    avg(cleaned_value) AS mean_value,
    stddev_samp(cleaned_value) AS stddev_value
FROM clean_visits JOIN dx_catalog ON dx_code = primary_dx_code JOIN measure_values USING (row_id)
GROUP BY dx_code, measure
