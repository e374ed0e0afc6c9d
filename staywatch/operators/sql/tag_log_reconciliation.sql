-- Patients and categories where held tags differ from the log's net count.
WITH held AS (
  SELECT patient_id, category, count(*) AS held FROM patient_tags WHERE category IS NOT NULL GROUP BY 1, 2
), logged AS (
  SELECT patient_id, category, sum(CASE WHEN upper(trim(event)) = 'INC' THEN 1 ELSE -1 END) AS logged
  FROM tag_log WHERE upper(trim(event)) IN ('INC', 'EXC') AND category IS NOT NULL GROUP BY 1, 2
)
SELECT coalesce(h.patient_id, l.patient_id) AS patient_id, coalesce(h.category, l.category) AS category,
       coalesce(h.held, 0)::BIGINT AS held, coalesce(l.logged, 0)::BIGINT AS logged
FROM held h FULL OUTER JOIN logged l ON h.patient_id = l.patient_id AND h.category = l.category
WHERE coalesce(h.held, 0) <> coalesce(l.logged, 0)
