-- uses: clean_visits
SELECT * FROM clean_visits ORDER BY row_id LIMIT 1000
