-- Stays and patients in each tier at 00:15 of every day in June 2024.
WITH days AS (
  SELECT d::DATE AS day, d::TIMESTAMP + INTERVAL 15 MINUTE AS t
  FROM range(TIMESTAMP '2024-06-01', TIMESTAMP '2024-07-01', INTERVAL 1 DAY) r(d)
), tiers(tier) AS (VALUES (46), (47)),
s AS (
  SELECT stay_id, patient_id, admitted_at, coalesce(discharged_at, CAST(discharge_date AS TIMESTAMP)) AS end_at
  FROM encounters WHERE stay_type = 'I' AND admitted_at IS NOT NULL
), inside AS (
  SELECT d.day, s.patient_id,
         CASE WHEN round(date_diff('second', s.admitted_at, d.t) / 86400.0) >= 30 THEN 47
              WHEN round(date_diff('second', s.admitted_at, d.t) / 86400.0) >= 15 THEN 46 END AS tier
  FROM days d JOIN s ON s.admitted_at <= d.t AND (s.end_at IS NULL OR s.end_at > d.t)
)
SELECT d.day, tr.tier, count(i.patient_id)::BIGINT AS stays, count(DISTINCT i.patient_id)::BIGINT AS patients
FROM days d CROSS JOIN tiers tr LEFT JOIN inside i ON i.day = d.day AND i.tier = tr.tier
GROUP BY d.day, tr.tier
