-- uses: diagnosis_mentions
SELECT
    bad_code,
    primary_mentions,
    secondary_mentions,
    count(dx_code)::INT AS candidates,
    CASE WHEN candidates = 1 THEN min(dx_code) END AS suggested_code
FROM (
    SELECT
        item AS bad_code,
        count(*) FILTER (place = 0) AS primary_mentions,
        count(*) FILTER (place > 0) AS secondary_mentions
    FROM diagnosis_mentions ANTI JOIN dx_catalog ON dx_code = item
    GROUP BY item
)
LEFT JOIN dx_catalog
    ON bad_code = dx_code[:3]
    OR bad_code[:-2] = dx_code AND regexp_matches(bad_code, '\d$')
    OR bad_code IN list_transform(
        range(1, length(dx_code)), lambda kept: dx_code[:kept] || 'X' || dx_code[kept + 2:]
    )
GROUP BY bad_code, primary_mentions, secondary_mentions
