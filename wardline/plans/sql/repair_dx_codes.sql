-- uses: listed_visits
SELECT
    row_id,
    primary_dx_code AS recorded_dx_code,
    coalesce(tidied, described, only_candidate, primary_dx_code) AS primary_dx_code,
    CASE
        WHEN tidied IS NOT NULL THEN 'tidied'
        WHEN described IS NOT NULL THEN 'description'
        WHEN only_candidate IS NOT NULL THEN 'only_candidate'
        ELSE 'none'
    END AS dx_evidence
FROM (
    SELECT
        row_id,
        primary_dx_code,
        (SELECT dx_code FROM dx_catalog WHERE dx_code = upper(code)) AS tidied,
        (
            SELECT if(count(*) = 1, min(dx_code), NULL)
            FROM dx_catalog
            WHERE description = primary_dx_description
        ) AS described,
        (
            SELECT if(count(*) = 1, min(dx_code), NULL)
            FROM dx_catalog
            WHERE upper(code) = dx_code[:3]
                OR upper(code)[:-2] = dx_code AND regexp_matches(code, '\d$')
                OR upper(code) IN list_transform(
                    range(1, length(dx_code)),
                    lambda kept: dx_code[:kept] || 'X' || dx_code[kept + 2:]
                )
        ) AS only_candidate
    FROM listed_visits ANTI JOIN dx_catalog ON dx_code = primary_dx_code
)
