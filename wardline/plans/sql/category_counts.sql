-- uses: clean_visits
SELECT
    stage,
    column_name,
    category,
    count(*) AS visits,
    (row_number() OVER (PARTITION BY stage, column_name ORDER BY visits DESC, category))::INT
        AS category_rank
FROM (
    SELECT 'raw' AS stage, department, insurance_type FROM visits_raw
    UNION ALL
    SELECT 'cleaned', department, insurance_type FROM clean_visits
) UNPIVOT (category FOR column_name IN (department, insurance_type))
GROUP BY stage, column_name, category
QUALIFY category_rank <= 10 OR stage <> 'raw' OR column_name <> 'department'
