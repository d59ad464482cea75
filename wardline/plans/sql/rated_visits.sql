-- uses: clean_visits
-- The cleaned visits with the catalog's rating of their primary diagnosis.
SELECT clean_visits.*, coalesce(severity, 'low') AS severity, high_risk
FROM clean_visits LEFT JOIN dx_catalog ON dx_code = primary_dx_code
