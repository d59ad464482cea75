-- uses: diagnosis_mentions, medication_mentions
WITH firsts AS (
    SELECT *
    FROM (SELECT true AS is_dx, * FROM diagnosis_mentions
        UNION ALL SELECT false, * FROM medication_mentions)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY research_id, is_dx, item ORDER BY admit_date NULLS LAST, row_id, place
    )
),
lists AS (
    SELECT
        research_id,
        is_dx,
        string_agg(item, '|' ORDER BY admit_date NULLS LAST, row_id, place) AS items
    FROM firsts
    GROUP BY research_id, is_dx
)
SELECT
    research_id,
    count(DISTINCT row_id) AS visits,
    coalesce(any_value(items) FILTER (is_dx), '') AS dx_codes,
    coalesce(any_value(items) FILTER (NOT is_dx), '') AS medications
FROM clean_visits LEFT JOIN lists USING (research_id)
GROUP BY research_id
