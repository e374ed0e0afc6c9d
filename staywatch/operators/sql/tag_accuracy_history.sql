-- Nights of patients per month on which a managed tag was due, held by the log, or both.
WITH nights AS (
  SELECT d::DATE AS day, d::TIMESTAMP + INTERVAL 15 MINUTE AS t
  FROM range(TIMESTAMP '2022-07-01', TIMESTAMP '2024-07-01', INTERVAL 1 DAY) r(d)
), oldest AS (
  SELECT day, patient_id, max(floor(date_diff('second', admitted_at, t) / 86400.0 + 0.5)) AS age
  FROM nights JOIN encounters ON admitted_at <= t
    AND coalesce(coalesce(discharged_at, CAST(discharge_date AS TIMESTAMP)) > t, true)
  WHERE stay_type = 'I' GROUP BY ALL
), due AS (
  SELECT day, patient_id, CASE WHEN age >= 30 THEN 47 ELSE 46 END AS category FROM oldest WHERE age >= 15
), held AS (
  SELECT day, patient_id, category
  FROM nights JOIN tag_log ON occurred_at <= day + INTERVAL 1 HOUR
  WHERE category IN (46, 47) AND upper(trim(event)) IN ('INC', 'EXC')
  GROUP BY ALL HAVING sum(CASE WHEN upper(trim(event)) = 'INC' THEN 1 ELSE -1 END) > 0
), both_ AS (
  SELECT day, category, d.patient_id IS NOT NULL AS due, h.patient_id IS NOT NULL AS held
  FROM due d FULL JOIN held h USING (day, patient_id, category)
)
SELECT date_trunc('month', n.day)::DATE AS month, c.category, count(*) FILTER (due) AS due,
       count(*) FILTER (held) AS held, count(*) FILTER (due AND held) AS matched
FROM nights n CROSS JOIN (VALUES (46), (47)) c(category) LEFT JOIN both_ b ON b.day = n.day AND b.category = c.category
GROUP BY ALL
