-- uses: clean_visits
SELECT row_id, defect, research_id
FROM (
    SELECT
        v.row_id,
        v.research_id,
        bool_or(v.discharge_date < v.admit_date) AS dates_reversed,
        bool_or(v.birth_year = 1900) AS placeholder_birth_year,
        bool_or(v.zip_code IN ('000', '999')) AS placeholder_zip,
        bool_or(v.bp_diastolic >= v.bp_systolic) AS pressure_reversed,
        bool_or(v.discharge_disposition = 'Expired' AND v.inpatient_mortality = 0)
            AS expired_but_alive,
        bool_or(NOT list_contains(departments, v.department)) AS unusual_department,
        bool_or(o.row_id < v.row_id AND o.admit_date = v.admit_date) AS same_day_repeat,
        bool_or(o.admit_date < v.admit_date AND o.discharge_date > v.admit_date)
            AS overlapping_stay,
        bool_or(o.inpatient_mortality = 1 AND o.discharge_date < v.admit_date) AS visit_after_death
    FROM clean_visits AS v
    LEFT JOIN dx_catalog ON dx_code = v.primary_dx_code
    LEFT JOIN clean_visits AS o ON o.research_id = v.research_id AND o.row_id <> v.row_id
    GROUP BY ALL
) UNPIVOT (applies FOR defect IN (COLUMNS(* EXCLUDE (row_id, research_id))))
WHERE applies
