-- uses: clean_visits
-- The cleaned visits with their trimmed primary code and the entries of their pipe lists.
SELECT
    *,
    nullif(regexp_replace(primary_dx_code, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), '') AS code,
    regexp_extract_all(
        coalesce(COLUMNS('^(secondary_dx_codes|procedure_codes|medications)$'), ''),
        '[^|\t-\r\x85\pZ](?:[^|]*[^|\t-\r\x85\pZ])?'
    ) AS '\1_list'
FROM clean_visits
