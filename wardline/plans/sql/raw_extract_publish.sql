-- uses: raw_cells
SELECT unnest(['csv', 'parquet']) AS file_format, *
FROM (
    SELECT
        column_name,
        count(*) AS row_count,
        count(nullif(cell, '')) AS filled,
        CASE WHEN column_type = 'VARCHAR' THEN coalesce(sum(length(cell)), 0)::BIGINT END
            AS characters
    FROM raw_cells
    GROUP BY column_name, column_type
)
