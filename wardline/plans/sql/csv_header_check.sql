-- uses: csv_headers
SELECT
    file_name,
    array_to_string(list_sort(absent), ',') AS missing_columns,
    array_to_string(list_sort(list_distinct(strange)), ',') AS unknown_columns,
    len(list_filter(sparse, lambda name: name IN names))::INT AS sparse_labs,
    data_lines,
    len(absent) = 0 AS accepted
FROM (
    SELECT
        *,
        list_filter(known, lambda name: name NOT IN names AND name NOT IN sparse) AS absent,
        list_filter(names, lambda name: name NOT IN known) AS strange
    FROM (
        SELECT
            *,
            ['hba1c_pct', 'lactate_mmol_l', 'troponin_ng_ml'] AS sparse,
            (
                SELECT list(column_name)
                FROM (DESCRIBE SELECT * EXCLUDE (row_id, received_at) FROM visits_raw)
            ) AS known
        FROM csv_headers
    )
)
