-- Stays in both tiers per night of a year for every pair of thresholds.
WITH nights AS (
  SELECT d::TIMESTAMP + INTERVAL 15 MINUTE AS t
  FROM range(TIMESTAMP '2023-07-01', TIMESTAMP '2024-07-01', INTERVAL 1 DAY) r(d)
), ages AS (
  SELECT t, least(60, floor(date_diff('second', admitted_at, t) / 86400.0 + 0.5)) AS age, count(*) AS n
  FROM nights JOIN encounters ON admitted_at <= t
    AND coalesce(coalesce(discharged_at, CAST(discharge_date AS TIMESTAMP)) > t, true)
  WHERE stay_type = 'I' GROUP BY ALL
), pairs AS (
  SELECT r.range::INT AS risk_days, l.range::INT AS long_days FROM range(1, 60) r JOIN range(2, 61) l ON r.range < l.range
), sizes AS (
  SELECT risk_days, long_days, t,
         coalesce(sum(n) FILTER (age >= risk_days AND age < long_days), 0)::BIGINT AS risk,
         coalesce(sum(n) FILTER (age >= long_days), 0)::BIGINT AS long
  FROM pairs CROSS JOIN nights LEFT JOIN ages USING (t) GROUP BY ALL
)
SELECT risk_days, long_days, avg(risk) AS risk_mean, max(risk) AS risk_max, avg(long) AS long_mean, max(long) AS long_max
FROM sizes GROUP BY ALL
