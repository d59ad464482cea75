-- uses: star_patient_ids
SELECT
    found_id AS patient_id,
    count(DISTINCT own_id) AS fingerprints,
    count(*) AS encounters,
    count(*) FILTER (own_id <> found_id) AS misassigned
FROM star_patient_ids
GROUP BY found_id
HAVING fingerprints > 1
