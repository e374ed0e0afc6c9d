-- Pairs of cohort stays and their patient's tags, counted per pending action.
WITH stays AS (
  SELECT stay_id, patient_id, discharge_date IS NULL AS is_open,
         round(date_diff('second', admitted_at, TIMESTAMP '2024-07-01 00:15:00') / 86400.0) AS age
  FROM encounters WHERE stay_type = 'I'
), cohort AS (
  SELECT s.* FROM stays s JOIN encounters e USING (stay_id)
  WHERE s.age >= 15 AND (s.is_open OR e.discharge_date = DATE '2024-06-30')
), pairs AS (
  SELECT CASE
           WHEN t.category IS NULL AND c.is_open THEN 'I'
           WHEN t.category = 46 AND c.age >= 30 THEN 'U'
           WHEN t.category IS NOT NULL AND NOT c.is_open THEN 'D'
           WHEN t.category NOT IN (46, 47) AND c.is_open THEN 'A'
           ELSE 'NA' END AS action
  FROM cohort c LEFT JOIN patient_tags t ON c.patient_id = t.patient_id
)
SELECT action, count(*)::BIGINT AS n FROM pairs GROUP BY action
