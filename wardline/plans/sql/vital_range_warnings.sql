-- uses: measure_values
SELECT
    column_name,
    count(raw_value) AS measured,
    count(*) FILTER (raw_value < low) AS too_low,
    count(*) FILTER (raw_value > high) AS too_high,
    avg(raw_value) AS raw_mean,
    avg(least(greatest(raw_value, low), high)) FILTER (raw_value IS NOT NULL) AS clamped_mean
FROM (VALUES
    ('heart_rate_bpm', 30, 180),
    ('o2_saturation_pct', 70, 100),
    ('temperature_f', 94, 106),
    ('bp_systolic', 60, 220)
) AS ranges (column_name, low, high)
LEFT JOIN measure_values ON measure = column_name
GROUP BY column_name
