-- Net additions per patient and category up to the run instant, when positive.
SELECT patient_id, category,
       sum(CASE WHEN upper(trim(event)) = 'INC' THEN 1 ELSE -1 END)::BIGINT AS net
FROM tag_log
WHERE upper(trim(event)) IN ('INC', 'EXC') AND category IS NOT NULL
  AND occurred_at <= TIMESTAMP '2024-07-01 00:15:00'
GROUP BY 1, 2 HAVING sum(CASE WHEN upper(trim(event)) = 'INC' THEN 1 ELSE -1 END) > 0
