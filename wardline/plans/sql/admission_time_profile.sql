-- uses: clean_visits
SELECT
    admit_type,
    (isodow(admit_date) - 1)::INT AS admit_weekday,
    try_cast(regexp_extract(admit_time, '^([01]\d|2[0-3]):[0-5]\d$', 1) AS INT) AS admit_hour,
    count(*) AS visits,
    visits / sum(visits) OVER (PARTITION BY admit_type) AS share
FROM clean_visits
GROUP BY admit_type, admit_weekday, admit_hour
