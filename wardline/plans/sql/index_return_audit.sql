-- uses: clean_visits
SELECT
    i.row_id,
    i.research_id,
    expected_admit,
    CASE
        WHEN expected_admit IS NULL THEN 'unverifiable'
        WHEN expected_admit >= DATE '2024-12-31' THEN 'after_end'
        WHEN r.admit_date = expected_admit THEN 'exact'
        WHEN r.admit_date IS NOT NULL THEN 'shifted'
        ELSE 'missing'
    END AS status,
    CASE WHEN status IN ('exact', 'shifted') THEN r.row_id END AS return_row_id
FROM (
    SELECT *, discharge_date + days_to_readmission AS expected_admit
    FROM clean_visits WHERE readmitted_30day = 1
) AS i
LEFT JOIN clean_visits AS r
    ON r.research_id = i.research_id
    AND r.row_id <> i.row_id
    AND r.admit_date BETWEEN expected_admit AND expected_admit + 2
QUALIFY row_number() OVER (PARTITION BY i.row_id ORDER BY r.admit_date, r.row_id) = 1
