-- uses: star_rows
SELECT
    encounter_id, 1 AS dx_sequence, 'Principal' AS dx_type, primary_dx_code AS icd10_cm_code,
    primary_dx_description AS dx_description
FROM star_rows
WHERE primary_dx_code IS NOT NULL
UNION ALL
SELECT
    encounter_id, generate_subscripts(secondary_dx_codes, 1)::INT + 1, 'Secondary',
    unnest(secondary_dx_codes), NULL
FROM star_rows
