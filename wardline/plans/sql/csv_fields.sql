-- uses: csv_header_check
-- The unquoted fields of each well-formed line of an accepted file, beside its header's names.
SELECT
    line_id,
    file_name,
    names,
    list_transform(texts, lambda text: CASE WHEN text NOT IN (
        '', 'N/A', 'n/a', 'NA', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN',
        'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
    ) THEN text END) AS texts,
    list_transform(texts, lambda text: try_cast(
        regexp_extract(text, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE
    )) AS doubles,
    list_transform(doubles, lambda x: CASE WHEN x = floor(x) THEN try_cast(x AS INT) END) AS ints,
    list_transform(
        texts, lambda text: CASE lower(text) WHEN 'true' THEN true WHEN 'false' THEN false END
    ) AS booleans
FROM (
    SELECT
        *,
        list_transform(
            regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
            lambda field: if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
        ) AS texts
    FROM visit_csv_lines JOIN csv_headers USING (file_name)
    WHERE line_id <> header_id
        AND file_name IN (SELECT file_name FROM csv_header_check WHERE accepted)
        AND regexp_full_match(',' || line, '(,("([^"]|"")*"|[^",]*))+')
)
WHERE len(texts) = len(names)
