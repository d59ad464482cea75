-- uses: star_rows
SELECT
    row_number() OVER (ORDER BY batch_no, row_id) AS encounter_id,
    row_id,
    batch_no,
    max(own_id) OVER (PARTITION BY age, gender, insurance_type, zip_code ORDER BY batch_no)
        AS patient_id,
    list_count([primary_dx_code] || secondary_dx_codes)::INT AS diagnoses,
    len(procedure_codes)::INT AS procedures
FROM (
    SELECT *, dense_rank() OVER (ORDER BY batch_no, first_row) AS own_id
    FROM (
        SELECT *, min(row_id) OVER (PARTITION BY batch_no, fingerprint) AS first_row FROM star_rows
    )
)
