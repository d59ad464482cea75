SELECT visits, count(*) AS patients
FROM (SELECT count(*) AS visits FROM visits_raw GROUP BY patient_id)
GROUP BY visits
