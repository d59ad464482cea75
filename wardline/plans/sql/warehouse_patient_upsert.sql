-- uses: first_demographics
WITH known AS (
    SELECT * FROM wh_patients WHERE research_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY research_id ORDER BY gender, birth_year NULLS LAST, zip_code NULLS LAST
    )
)
SELECT *, 'kept' AS action FROM known ANTI JOIN first_demographics USING (research_id)
UNION ALL
SELECT *, 'inserted' FROM first_demographics ANTI JOIN known USING (research_id)
UNION ALL
SELECT *, 'unchanged' FROM (FROM first_demographics INTERSECT FROM known)
UNION ALL
SELECT *, 'updated'
FROM (FROM first_demographics EXCEPT FROM known) SEMI JOIN known USING (research_id)
