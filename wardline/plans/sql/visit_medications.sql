-- uses: medication_mentions
SELECT
    row_id,
    (row_number() OVER (PARTITION BY row_id ORDER BY min(place)))::INT AS medication_no,
    research_id,
    admit_date,
    item AS medication
FROM medication_mentions
GROUP BY row_id, research_id, admit_date, item
