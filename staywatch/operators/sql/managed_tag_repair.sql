-- Changes after which each patient holds exactly the managed tag that the longest open stay earns.
WITH ages AS (
  SELECT patient_id, max(round(date_diff('second', admitted_at, TIMESTAMP '2024-07-01 00:15:00') / 86400.0)) AS age
  FROM encounters WHERE stay_type = 'I' AND discharge_date IS NULL AND admitted_at IS NOT NULL GROUP BY patient_id
), due AS (
  SELECT patient_id, CASE WHEN age >= 30 THEN 47 ELSE 46 END AS due FROM ages WHERE age >= 15
), judged AS (
  SELECT t.patient_id, tag_id, category,
         CASE WHEN due IS NULL THEN 'not_due' WHEN category <> due THEN 'wrong_tier'
              WHEN tag_id > min(tag_id) OVER (PARTITION BY t.patient_id, category) THEN 'duplicate' END AS reason
  FROM patient_tags t LEFT JOIN due USING (patient_id) WHERE category IN (46, 47)
)
SELECT patient_id, tag_id, category, 'removed' AS change, reason FROM judged WHERE reason IS NOT NULL
UNION ALL
SELECT patient_id, NULL, due, 'added', 'missing' FROM due
WHERE NOT EXISTS (SELECT 1 FROM patient_tags t WHERE t.patient_id = due.patient_id AND t.category = due.due)
