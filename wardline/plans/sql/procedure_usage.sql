-- uses: clean_visits
SELECT
    procedure_code,
    description,
    count(*) AS mentions,
    count(DISTINCT row_id) AS visits,
    count(cost_usd) > 0 AS in_catalog
FROM (
    SELECT
        row_id,
        nullif(
            regexp_replace(COLUMNS(* EXCLUDE (row_id)), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), ''
        ) AS '\0'
    FROM (
        SELECT
            row_id,
            unnest(string_split(procedure_codes, '|')) AS procedure_code,
            unnest(string_split(procedure_descriptions, '|')) AS description
        FROM clean_visits
    )
)
LEFT JOIN procedure_catalog USING (procedure_code, description)
WHERE procedure_code IS NOT NULL OR description IS NOT NULL
GROUP BY procedure_code, description
