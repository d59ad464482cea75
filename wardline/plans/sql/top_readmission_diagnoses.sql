-- uses: labelled_visits
SELECT
    dx_code,
    description,
    (row_number() OVER (ORDER BY rate DESC, visits DESC, dx_code))::INT AS rate_rank,
    visits, readmitted, rate
FROM (
    SELECT
        dx_code,
        description,
        count(*) AS visits,
        count(*) FILTER (readmitted_30day = 1) AS readmitted,
        readmitted / visits AS rate
    FROM labelled_visits JOIN dx_catalog ON dx_code = primary_dx_code
    GROUP BY dx_code, description
)
QUALIFY rate_rank <= 10
