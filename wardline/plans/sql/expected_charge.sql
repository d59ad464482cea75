-- uses: listed_visits
SELECT
    row_id,
    coalesce(cost, 0) AS procedure_cost,
    (coalesce(base, 5000) * (1 + 0.295::DOUBLE * length_of_stay_days) + procedure_cost)
        * CASE admit_type WHEN 'Emergency' THEN 1.25 WHEN 'Trauma' THEN 1.40 ELSE 1 END
        AS expected_usd,
    total_charges_usd / nullif(expected_usd, 0) AS charge_ratio
FROM listed_visits
LEFT JOIN (
    SELECT row_id, sum(cost_usd) AS cost
    FROM (SELECT row_id, unnest(procedure_codes_list) AS procedure_code FROM listed_visits)
    JOIN procedure_catalog USING (procedure_code)
    GROUP BY row_id
) USING (row_id)
LEFT JOIN (VALUES
    ('Emergency', 4500), ('Cardiology', 8000), ('Orthopedics', 9000), ('Oncology', 12000),
    ('Neurology', 7000), ('General Surgery', 10000), ('Internal Medicine', 5000),
    ('Pediatrics', 4000), ('OB/GYN', 6000), ('Pulmonology', 6500), ('Nephrology', 7000),
    ('Psychiatry', 4500), ('ICU', 15000), ('Radiology', 3000)
) AS prices (department, base) USING (department)
