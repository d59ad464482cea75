SELECT patients_per_id, count(*) AS research_ids, sum(patients_per_id)::BIGINT AS patients
FROM (
    SELECT count(DISTINCT patient_id) AS patients_per_id
    FROM visits_raw
    GROUP BY sha256(patient_id)[:12]
)
GROUP BY patients_per_id
