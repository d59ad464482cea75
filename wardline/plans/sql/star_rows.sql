-- The trimmed extract, numbered and converted, with each row's unconverted fingerprint.
SELECT
    row_number() OVER (ORDER BY row_id) AS encounter_id,
    row_id,
    batch_no,
    {
        'numbers': list_transform(
            [t.age, t.zip_code, t.visit_number], lambda x: if(isnan(x), NULL, x)
        ),
        'texts': list_transform(
            [t.gender, t.race_ethnicity, t.state, t.insurance_type], lambda x: nullif(x, '')
        )
    } AS fingerprint,
    printf('%05d', try_cast(trunc(t.zip_code) AS INT)) AS zip_code,
    try_cast(trunc(COLUMNS([
        'age', 'visit_number', 'readmitted_30day', 'days_to_readmission', 'inpatient_mortality',
        'bp_systolic', 'bp_diastolic'
    ])) AS INT) AS '\0',
    try_cast(replace(COLUMNS([
        'length_of_stay_days', 'total_charges_usd', 'o2_saturation_pct', 'bmi', 'creatinine_mg_dl',
        'hba1c_pct'
    ])::VARCHAR, 'nan', '') AS DOUBLE) AS '\0',
    nullif(regexp_replace(COLUMNS([
        'gender', 'race_ethnicity', 'state', 'insurance_type', 'admit_date', 'discharge_date',
        'department', 'admit_type', 'primary_dx_code', 'primary_dx_description',
        'discharge_disposition'
    ]), '^[\t-\r\x85\pZ]+$', ''), '') AS '\0',
    regexp_extract_all(
        coalesce(COLUMNS(['secondary_dx_codes', 'procedure_codes']), ''),
        '[^|\t-\r\x85\pZ](?:[^|]*[^|\t-\r\x85\pZ])?'
    ) AS '\0'
FROM visits_trimmed AS t
