-- uses: present_values
-- The raw records with their valid dates and trimmed categories alongside.
SELECT
    *,
    try_cast(
        regexp_extract(
            COLUMNS('^(admit_date|discharge_date|date_of_birth)$'),
            '^([1-9]\d{3}|0[1-9]\d\d|00[1-9]\d|000[1-9])-\d{1,2}-\d{1,2}$'
        ) AS DATE
    ) AS 'valid_\1',
    regexp_replace(COLUMNS('^(department|gender|insurance_type|zip_code)$'), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
        AS 'trimmed_\1'
FROM present_values
