-- uses: listed_visits
SELECT
    dx_code,
    comorbid_code,
    expected_rate,
    count(row_id) AS visits,
    count(row_id) FILTER (comorbid_code IN secondary_dx_codes_list) AS with_comorbidity,
    with_comorbidity / nullif(visits, 0) AS observed_rate
FROM (
    SELECT dx_code, other.dx_code AS comorbid_code, max(other.probability) AS expected_rate
    FROM (SELECT dx_code, unnest(comorbidities) AS other FROM dx_catalog)
    WHERE comorbid_code IS NOT NULL
    GROUP BY ALL
)
LEFT JOIN listed_visits ON primary_dx_code = dx_code
GROUP BY dx_code, comorbid_code, expected_rate
