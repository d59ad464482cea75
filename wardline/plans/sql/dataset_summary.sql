-- uses: present_values, visits_per_patient
SELECT
    count(*) AS row_count,
    count(DISTINCT patient_id) AS patients,
    avg(readmitted_30day) AS readmission_rate,
    avg(inpatient_mortality) AS mortality_rate,
    count(*) - (
        SELECT count(*)
        FROM (
            SELECT DISTINCT * EXCLUDE (row_id)
            FROM present_values
            JOIN (
                SELECT row_id, (COLUMNS(* EXCLUDE (row_id, received_at))::VARCHAR = '') IS TRUE
                    AS 'empty_\0'
                FROM visits_raw
            ) USING (row_id)
        )
    ) AS duplicate_rows,
    count(*) / nullif(count(DISTINCT patient_id), 0) AS mean_visits,
    (SELECT max(visits) FROM visits_per_patient) AS max_visits
FROM visits_raw
