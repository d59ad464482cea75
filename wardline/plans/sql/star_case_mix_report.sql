-- uses: star_rows
SELECT
    (SELECT dx_code FROM dx_catalog WHERE dx_code = primary_dx_code) AS dx_code,
    coalesce((
        SELECT arg_max(severity, list_position(['low', 'medium', 'high', 'critical'], severity))
        FROM dx_catalog
        WHERE list_contains(secondary_dx_codes, dx_code)
            AND dx_code IS DISTINCT FROM primary_dx_code
    ), 'none') AS comorbidity,
    len(procedure_codes) > 0 AS has_procedure,
    count(*) AS encounters,
    median(length_of_stay_days) FILTER (isfinite(length_of_stay_days)) AS median_stay_days,
    median(total_charges_usd) FILTER (isfinite(total_charges_usd)) AS median_charges_usd,
    count(*) FILTER (readmitted_30day = 1) / count(*) AS readmission_rate,
    count(*) FILTER (inpatient_mortality = 1) / count(*) AS mortality_rate
FROM star_rows
GROUP BY 1, 2, 3
