-- Inpatient stays aged at least 15 that are open or left yesterday.
SELECT stay_id, patient_id, age, is_open FROM (
  SELECT stay_id, patient_id, discharge_date, discharge_date IS NULL AS is_open,
         round(date_diff('second', admitted_at, TIMESTAMP '2024-07-01 00:15:00') / 86400.0)::INT AS age
  FROM encounters WHERE stay_type = 'I'
) WHERE age >= 15 AND (is_open OR discharge_date = DATE '2024-06-30')
