-- uses: clean_visits
SELECT
    row_id,
    coalesce(
        stored_id,
        (SELECT coalesce(max(encounter_id), 0) FROM wh_encounters)
            + row_number() OVER (PARTITION BY stored_id IS NULL ORDER BY row_id)
    ) AS encounter_id,
    if(stored_id IS NULL, 'inserted', 'updated') AS action,
    research_id, admit_date, discharge_date, department, total_charges_usd
FROM (
    SELECT
        *,
        (
            SELECT min(encounter_id) FROM wh_encounters AS e
            WHERE e.research_id = v.research_id AND e.admit_date = v.admit_date
        ) AS stored_id
    FROM clean_visits AS v
    WHERE admit_date IS NOT NULL
    QUALIFY row_id = min(row_id) OVER (PARTITION BY research_id, admit_date)
)
