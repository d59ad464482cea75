-- uses: next_visits
SELECT
    CASE
        WHEN code IS NULL OR next_code IS NULL THEN 'unknown'
        WHEN code = next_code THEN 'same'
        WHEN next_code IN secondary_dx_codes_list THEN 'related'
        ELSE 'unrelated'
    END AS relation,
    count(*) AS pairs,
    count(*) / sum(count(*)) OVER () AS share
FROM next_visits
WHERE returned AND readmitted_30day = 1
GROUP BY relation
