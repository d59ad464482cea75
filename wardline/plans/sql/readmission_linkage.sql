-- uses: clean_visits
SELECT
    row_id,
    research_id,
    (row_number() OVER timeline)::INT AS visit_sequence,
    admit_date,
    discharge_date,
    lag(discharge_date) OVER timeline AS prev_discharge,
    (admit_date - prev_discharge)::INT AS days_since_discharge,
    coalesce(days_since_discharge BETWEEN 1 AND 30, false) AS is_readmission
FROM clean_visits
WINDOW timeline AS (PARTITION BY research_id ORDER BY admit_date NULLS LAST, row_id)
