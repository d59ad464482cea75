-- uses: warehouse_rows
SELECT
    c.table_name,
    constraint_type,
    column_name,
    CASE constraint_type || ' ' || column_name
        WHEN 'one_to_one encounter_id' THEN (
            SELECT count(DISTINCT encounter_id) FROM wh_encounters AS e
            WHERE 1 <> (
                SELECT count(*) FROM warehouse_rows AS r
                WHERE r.table_name = c.table_name AND r.encounter_id = e.encounter_id
            )
        )
        ELSE (
            SELECT count(*)
            FROM (
                SELECT *, count(first_column) OVER (PARTITION BY table_name, first_column) AS peers
                FROM warehouse_rows
            ) AS r
            WHERE r.table_name = c.table_name AND CASE constraint_type || ' ' || column_name
                WHEN 'foreign_key research_id' THEN r.research_id NOT IN (
                    SELECT research_id FROM wh_patients WHERE research_id IS NOT NULL
                ) AND r.research_id IS NOT NULL
                WHEN 'foreign_key encounter_id' THEN r.encounter_id NOT IN (
                    SELECT encounter_id FROM wh_encounters WHERE encounter_id IS NOT NULL
                ) AND r.encounter_id IS NOT NULL
                WHEN 'not_null research_id' THEN r.research_id IS NULL
                WHEN 'not_null encounter_id' THEN r.encounter_id IS NULL
                WHEN 'not_null department' THEN r.department IS NULL
                WHEN 'not_null insurance_type' THEN r.insurance_type IS NULL
                WHEN 'max_length research_id' THEN length(r.research_id) > 12
                WHEN 'max_length department' THEN length(r.department) > 50
                WHEN 'max_length insurance_type' THEN length(r.insurance_type) > 50
                ELSE peers > 1
            END
        )
    END AS violations
FROM (
    SELECT constraint_type, column_name, unnest(table_names) AS table_name
    FROM (VALUES
        ('primary_key', 'research_id', ['patients']),
        ('primary_key', 'encounter_id', ['encounters']),
        ('foreign_key', 'research_id', ['encounters', 'ed_utilization']),
        ('foreign_key', 'encounter_id',
            ['vitals', 'lab_results', 'encounter_outcomes', 'ed_utilization']),
        ('one_to_one', 'encounter_id',
            ['vitals', 'lab_results', 'encounter_outcomes', 'ed_utilization']),
        ('not_null', 'research_id', ['patients', 'encounters', 'ed_utilization']),
        ('not_null', 'encounter_id', ['encounters']),
        ('not_null', 'department', ['encounters']),
        ('not_null', 'insurance_type', ['encounters']),
        ('max_length', 'research_id', ['patients', 'encounters', 'ed_utilization']),
        ('max_length', 'department', ['encounters']),
        ('max_length', 'insurance_type', ['encounters'])
    ) AS checks (constraint_type, column_name, table_names)
) AS c
