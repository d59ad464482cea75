-- uses: listed_visits
-- One row per diagnosis code of each visit; the primary one has place 0.
SELECT row_id, research_id, admit_date, 0 AS place, code AS item
FROM listed_visits
WHERE code IS NOT NULL
UNION ALL
SELECT
    row_id, research_id, admit_date,
    generate_subscripts(secondary_dx_codes_list, 1),
    unnest(secondary_dx_codes_list)
FROM listed_visits
