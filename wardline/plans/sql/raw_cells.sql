-- One row per cell of the extract's data columns, as text, with the column's type.
SELECT column_name, column_type, if(column_type = 'DOUBLE' AND cell LIKE '%nan', NULL, cell) AS cell
FROM (SELECT COLUMNS(* EXCLUDE (row_id, received_at))::VARCHAR FROM visits_raw)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
JOIN (DESCRIBE FROM visits_raw) USING (column_name)
