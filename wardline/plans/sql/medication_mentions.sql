-- uses: listed_visits
-- One row per entry of each visit's medication list.
SELECT
    row_id, research_id, admit_date,
    generate_subscripts(medications_list, 1) AS place,
    unnest(medications_list) AS item
FROM listed_visits
