-- Long-stay tags for open stays aged at least 30 of patients without 47.
SELECT stay_id, patient_id, 47 AS category
FROM encounters e WHERE stay_type = 'I' AND discharge_date IS NULL
  AND round(date_diff('second', admitted_at, TIMESTAMP '2024-07-01 00:15:00') / 86400.0) >= 30
  AND NOT EXISTS (SELECT 1 FROM patient_tags t WHERE t.patient_id = e.patient_id AND t.category = 47)
