SELECT *
FROM (SELECT DISTINCT * FROM wh_encounters)
LEFT JOIN (SELECT DISTINCT * FROM wh_patients) USING (research_id)
LEFT JOIN (SELECT DISTINCT * FROM wh_vitals) USING (encounter_id)
LEFT JOIN (SELECT DISTINCT * FROM wh_lab_results) USING (encounter_id)
LEFT JOIN (SELECT DISTINCT * FROM wh_encounter_outcomes) USING (encounter_id)
LEFT JOIN (
    SELECT encounter_id, ed_visits_past_6mo FROM (SELECT DISTINCT * FROM wh_ed_utilization)
) USING (encounter_id)
