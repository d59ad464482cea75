-- uses: listed_visits
SELECT
    research_id, count(*) AS visits, min(admit_date) AS first_admit, max(admit_date) AS last_admit
FROM listed_visits
WHERE 'Quenzaformil' IN medications_list
GROUP BY research_id
