-- uses: next_visits
SELECT
    dimension,
    dimension_value,
    count(*) AS visits,
    count(*) FILTER (flagged) AS recorded,
    count(*) FILTER (returned) AS derived,
    count(*) FILTER (flagged AND returned) AS confirmed,
    recorded / visits AS recorded_rate,
    derived / visits AS derived_rate
FROM (
    SELECT
        readmitted_30day = 1 AS flagged,
        returned,
        'all' AS "all",
        COLUMNS([
            'primary_dx_code', 'insurance_type', 'department', 'has_pcp', 'lives_alone',
            'has_transportation', 'ed_visits_past_6mo'
        ])::VARCHAR
    FROM next_visits
    WHERE readmitted_30day IN (0, 1)
) UNPIVOT INCLUDE NULLS (dimension_value FOR dimension IN (COLUMNS(* EXCLUDE (flagged, returned))))
GROUP BY dimension, dimension_value
