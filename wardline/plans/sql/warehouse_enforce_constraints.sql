-- uses: warehouse_rows
WITH judged AS (
    SELECT
        *,
        CASE
            WHEN first_column IS NULL
                OR table_name IN ('encounters', 'ed_utilization') AND research_id IS NULL
                OR table_name = 'encounters' AND (department IS NULL OR insurance_type IS NULL)
                THEN 'null_value'
            WHEN length(research_id) > 12 OR length(department) > 50 OR length(insurance_type) > 50
                THEN 'too_long'
            WHEN count(*) OVER (PARTITION BY table_name, first_column) > 1 THEN 'key_conflict'
        END AS fault
    FROM (SELECT *, count(*) AS copies FROM warehouse_rows GROUP BY ALL)
),
good_patients AS (SELECT research_id FROM judged WHERE table_name = 'patients' AND fault IS NULL),
good_encounters AS (
    SELECT encounter_id FROM judged
    WHERE table_name = 'encounters' AND fault IS NULL AND research_id IN (FROM good_patients)
)
SELECT
    table_name,
    CASE
        WHEN fault IS NOT NULL THEN fault
        WHEN research_id IS NOT NULL AND research_id NOT IN (FROM good_patients) THEN 'orphan'
        WHEN encounter_id IS NOT NULL AND encounter_id NOT IN (FROM good_encounters) THEN 'orphan'
        ELSE 'accepted'
    END AS outcome,
    count(*) AS row_count
FROM judged
GROUP BY ALL
UNION ALL
SELECT table_name, 'repeat', sum(copies - 1)::BIGINT FROM judged WHERE copies > 1 GROUP BY ALL
