-- uses: diagnosis_mentions
WITH codes AS (
    SELECT DISTINCT row_id, item FROM diagnosis_mentions SEMI JOIN dx_catalog ON dx_code = item
),
needed AS (SELECT greatest(5, count(*) * 0.002) FROM clean_visits),
twos AS (
    SELECT row_id, [a.item, b.item] AS items
    FROM codes AS a JOIN codes AS b USING (row_id) WHERE a.item < b.item
    QUALIFY count(*) OVER (PARTITION BY items) >= (FROM needed)
),
threes AS (
    SELECT row_id, twos.items || [item] AS larger
    FROM twos JOIN codes USING (row_id) WHERE twos.items[-1] < item
    QUALIFY count(*) OVER (PARTITION BY larger) >= (FROM needed)
),
fours AS (
    SELECT row_id, larger || [item] AS largest
    FROM threes JOIN codes USING (row_id) WHERE larger[-1] < item
    QUALIFY count(*) OVER (PARTITION BY largest) >= (FROM needed)
)
SELECT
    array_to_string(items, '|') AS dx_codes,
    len(items)::INT AS set_size,
    count(*) AS visits,
    count(*) / (SELECT count(*) FROM clean_visits) AS support
FROM (FROM twos UNION ALL FROM threes UNION ALL FROM fours)
GROUP BY items
