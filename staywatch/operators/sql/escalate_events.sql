-- One risk-tag removal per open stay aged at least 30 whose patient holds 46.
SELECT stay_id, patient_id, 46 AS category, 'EXC' AS event, TIMESTAMP '2024-07-01 00:15:00' AS occurred_at
FROM encounters e WHERE stay_type = 'I' AND discharge_date IS NULL
  AND round(date_diff('second', admitted_at, TIMESTAMP '2024-07-01 00:15:00') / 86400.0) >= 30
  AND EXISTS (SELECT 1 FROM patient_tags t WHERE t.patient_id = e.patient_id AND t.category = 46)
