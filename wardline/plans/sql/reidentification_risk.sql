-- uses: first_demographics
SELECT
    class_size,
    count(*) AS classes,
    class_size * count(*) AS patients,
    sum(patients) OVER (ORDER BY class_size) / sum(patients) OVER () AS cumulative_share
FROM (SELECT count(*) AS class_size FROM first_demographics GROUP BY gender, birth_year, zip_code)
GROUP BY class_size
