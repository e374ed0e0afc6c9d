-- Patients with an open inpatient stay aged at least 15: stays, greatest age, tier, tags held.
WITH o AS (
  SELECT patient_id,
         round(date_diff('second', admitted_at, TIMESTAMP '2024-07-01 00:15:00') / 86400.0)::INT AS age
  FROM encounters WHERE stay_type = 'I' AND discharge_date IS NULL
), p AS (
  SELECT patient_id, count(*)::BIGINT AS open_stays, max(age) AS max_age FROM o
  GROUP BY patient_id HAVING max(age) >= 15
)
SELECT p.patient_id, p.open_stays, p.max_age, CASE WHEN p.max_age >= 30 THEN 47 ELSE 46 END AS tier,
       coalesce((SELECT list(DISTINCT t.category ORDER BY t.category) FROM patient_tags t
                 WHERE t.patient_id = p.patient_id AND t.category IS NOT NULL), []::INT[]) AS held
FROM p
