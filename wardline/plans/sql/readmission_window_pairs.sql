-- uses: clean_visits
SELECT
    i.row_id AS index_row_id,
    r.row_id AS return_row_id,
    research_id,
    (r.admit_date - i.discharge_date)::INT AS gap_days
FROM clean_visits AS i JOIN clean_visits AS r USING (research_id)
WHERE i.row_id <> r.row_id AND gap_days BETWEEN 1 AND 30
