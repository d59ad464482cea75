-- uses: raw_cells
SELECT
    column_name,
    (row_number() OVER (ORDER BY count(cell), column_name))::INT AS missing_rank,
    count(*) - count(cell) AS missing,
    100 * missing / count(*) AS missing_pct
FROM raw_cells
GROUP BY column_name
HAVING missing > 0
QUALIFY missing_rank <= 15
