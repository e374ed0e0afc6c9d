-- Tier earned by each open inpatient stay aged at least 15.
SELECT stay_id, patient_id, age, CASE WHEN age >= 30 THEN 47 ELSE 46 END AS tier FROM (
  SELECT stay_id, patient_id,
         round(date_diff('second', admitted_at, TIMESTAMP '2024-07-01 00:15:00') / 86400.0)::INT AS age
  FROM encounters WHERE stay_type = 'I' AND discharge_date IS NULL
) WHERE age >= 15
