-- uses: star_rows
SELECT
    encounter_id, proc_sequence, if(proc_sequence = 1, 'Principal', 'Secondary') AS proc_type,
    cpt_code, NULL::VARCHAR AS proc_description
FROM (
    SELECT
        encounter_id,
        generate_subscripts(procedure_codes, 1)::INT AS proc_sequence,
        unnest(procedure_codes) AS cpt_code
    FROM star_rows
)
