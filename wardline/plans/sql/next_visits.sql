-- uses: listed_visits
-- The cleaned visits with the days until, and the code of, the patient's very next visit.
SELECT
    *,
    lead(admit_date) OVER timeline - discharge_date AS gap,
    coalesce(gap BETWEEN 1 AND 30, false) AS returned,
    lead(code) OVER timeline AS next_code
FROM listed_visits
WINDOW timeline AS (PARTITION BY research_id ORDER BY admit_date NULLS LAST, row_id)
