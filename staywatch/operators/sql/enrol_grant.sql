-- Tiered tags for open stays aged at least 15 of patients with no tag row.
SELECT stay_id, patient_id, CASE WHEN age >= 30 THEN 47 ELSE 46 END AS category FROM (
  SELECT stay_id, patient_id,
         round(date_diff('second', admitted_at, TIMESTAMP '2024-07-01 00:15:00') / 86400.0) AS age
  FROM encounters e WHERE stay_type = 'I' AND discharge_date IS NULL
    AND NOT EXISTS (SELECT 1 FROM patient_tags t WHERE t.patient_id = e.patient_id)
) WHERE age >= 15
