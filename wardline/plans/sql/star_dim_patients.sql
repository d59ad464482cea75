-- uses: star_patient_ids
SELECT
    own_id AS patient_id, age, gender, race_ethnicity, state, zip_code, insurance_type,
    visit_number AS visits_in_dataset
FROM star_patient_ids
WHERE row_id = first_row
