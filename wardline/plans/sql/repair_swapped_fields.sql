-- uses: parsed_records
WITH spellings AS (
    SELECT patient_id, first_name, last_name, count(*) AS uses FROM visits_raw GROUP BY ALL
)
SELECT
    r.row_id,
    coalesce(
        valid_admit_date > valid_discharge_date
            AND valid_admit_date - valid_discharge_date = floor(r.length_of_stay_days),
        false
    ) AS dates_swapped,
    coalesce(reversed.uses > own.uses, false) AS names_swapped,
    if(dates_swapped, r.discharge_date, r.admit_date) AS admit_date,
    if(dates_swapped, r.admit_date, r.discharge_date) AS discharge_date,
    if(names_swapped, r.last_name, r.first_name) AS first_name,
    if(names_swapped, r.first_name, r.last_name) AS last_name
FROM visits_raw AS r
JOIN parsed_records AS p ON p.row_id = r.row_id
LEFT JOIN spellings AS own
    ON own.patient_id = r.patient_id
    AND own.first_name = r.first_name
    AND own.last_name = r.last_name
LEFT JOIN spellings AS reversed
    ON reversed.patient_id = r.patient_id
    AND reversed.first_name = r.last_name
    AND reversed.last_name = r.first_name
WHERE dates_swapped OR names_swapped
