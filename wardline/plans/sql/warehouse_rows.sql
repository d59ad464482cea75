-- The rows of all six tables; a column that a table lacks is null.
SELECT 'patients' AS table_name, 4 AS width, research_id AS first_column, * FROM wh_patients
UNION ALL BY NAME
SELECT 'encounters' AS table_name, 12 AS width, encounter_id::VARCHAR AS first_column, *
FROM wh_encounters
UNION ALL BY NAME
SELECT 'vitals' AS table_name, 7 AS width, encounter_id::VARCHAR AS first_column, * FROM wh_vitals
UNION ALL BY NAME
SELECT 'lab_results' AS table_name, 10 AS width, encounter_id::VARCHAR AS first_column, *
FROM wh_lab_results
UNION ALL BY NAME
SELECT 'encounter_outcomes' AS table_name, 5 AS width, encounter_id::VARCHAR AS first_column, *
FROM wh_encounter_outcomes
UNION ALL BY NAME
SELECT 'ed_utilization' AS table_name, 3 AS width, encounter_id::VARCHAR AS first_column, *
FROM wh_ed_utilization
