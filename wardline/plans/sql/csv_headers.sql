-- Each delivered file's header as a list of names.
SELECT
    file_name,
    min(line_id) AS header_id,
    count(*) - 1 AS data_lines,
    list_transform(
        string_split(arg_min(line, line_id), ','),
        lambda name: regexp_replace(name, '^"(.*)"$', '\1')
    ) AS names
FROM visit_csv_lines
GROUP BY file_name
