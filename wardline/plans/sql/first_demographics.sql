-- uses: clean_visits
-- Each patient as their first cleaned visit describes them.
SELECT research_id, gender, birth_year, zip_code
FROM clean_visits
QUALIFY row_id = min(row_id) OVER (PARTITION BY research_id)
