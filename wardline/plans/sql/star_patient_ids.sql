-- uses: star_rows
-- Each row's own patient id and the one that the four-column lookup finds.
SELECT *, max(own_id) OVER (PARTITION BY age, gender, insurance_type, zip_code) AS found_id
FROM (
    SELECT *, dense_rank() OVER (ORDER BY first_row) AS own_id
    FROM (SELECT *, min(row_id) OVER (PARTITION BY fingerprint) AS first_row FROM star_rows)
)
