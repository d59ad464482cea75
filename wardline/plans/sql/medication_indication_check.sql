-- uses: diagnosis_mentions, medication_mentions
SELECT
    medication,
    count(*) AS visits,
    count(*) FILTER (first_reason = 0) AS for_primary,
    count(*) FILTER (first_reason > 0) AS for_secondary,
    count(*) FILTER (first_reason IS NULL) AS unexplained
FROM (
    SELECT row_id, medication, min(place) AS first_reason
    FROM (SELECT row_id, item AS medication FROM medication_mentions)
    LEFT JOIN (
        SELECT row_id, place, unnest(medications) AS medication
        FROM diagnosis_mentions JOIN dx_catalog ON dx_code = item
    ) USING (row_id, medication)
    GROUP BY row_id, medication
)
GROUP BY medication
