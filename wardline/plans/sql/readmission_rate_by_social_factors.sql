-- uses: labelled_visits
SELECT
    coalesce(pcp, 'all') AS has_pcp,
    coalesce(alone, 'all') AS lives_alone,
    coalesce(transport, 'all') AS has_transportation,
    count(*) AS visits,
    count(*) FILTER (readmitted_30day = 1) AS readmitted,
    readmitted / visits AS rate
FROM (
    SELECT
        coalesce(has_pcp::VARCHAR, 'unknown') AS pcp,
        coalesce(lives_alone::VARCHAR, 'unknown') AS alone,
        coalesce(has_transportation::VARCHAR, 'unknown') AS transport,
        readmitted_30day
    FROM labelled_visits
)
GROUP BY CUBE (pcp, alone, transport)
HAVING visits > 0
