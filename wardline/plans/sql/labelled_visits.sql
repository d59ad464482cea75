-- uses: clean_visits
-- The cleaned visits whose readmission was recorded.
SELECT * FROM clean_visits WHERE readmitted_30day IN (0, 1)
