-- uses: present_values
SELECT
    min(first_row) AS row_id,
    patient_id,
    admit_date,
    sum(copies - 1)::BIGINT AS exact_repeats,
    count(*) - 1 AS other_repeats
FROM (
    SELECT * EXCLUDE (row_id), min(row_id) AS first_row, count(*) AS copies
    FROM present_values
    GROUP BY ALL
)
GROUP BY patient_id, admit_date
