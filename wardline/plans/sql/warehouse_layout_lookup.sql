SELECT 'patient' AS lookup, count(*) AS row_count, count(DISTINCT encounter_id) AS encounters
FROM wh_encounters
WHERE research_id = (
    SELECT research_id FROM wh_encounters WHERE research_id IS NOT NULL
    GROUP BY research_id ORDER BY count(*) DESC, research_id LIMIT 1
)
UNION ALL
SELECT 'date_range', count(*), count(DISTINCT encounter_id)
FROM wh_encounters WHERE admit_date BETWEEN DATE '2023-01-01' AND DATE '2023-03-31'
UNION ALL
SELECT 'department', count(*), count(DISTINCT encounter_id)
FROM wh_encounters WHERE department = 'Cardiology'
UNION ALL
SELECT 'insurance', count(*), count(DISTINCT encounter_id)
FROM wh_encounters WHERE insurance_type = 'Medicaid'
UNION ALL
SELECT 'readmitted', count(*), count(DISTINCT encounter_id)
FROM wh_encounter_outcomes WHERE readmitted_30day = 1
