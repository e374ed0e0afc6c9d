-- One removal per stay left yesterday and managed tag of its patient.
SELECT e.stay_id, t.tag_id, t.patient_id, t.category, 'EXC' AS event, e.discharged_at AS occurred_at
FROM encounters e JOIN patient_tags t ON e.patient_id = t.patient_id AND t.category IN (46, 47)
WHERE e.stay_type = 'I' AND e.discharge_date = DATE '2024-06-30'
