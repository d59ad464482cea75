-- uses: star_rows
SELECT
    encounter_id,
    list_count([primary_dx_code] || secondary_dx_codes)::INT AS diagnoses,
    len(procedure_codes)::INT AS procedures,
    coalesce(list_aggregate([primary_dx_code] || secondary_dx_codes, 'string_agg', '|'), '')
        AS dx_codes,
    array_to_string(procedure_codes, '|') AS procedure_codes
FROM star_rows
