-- Open inpatient stays and patients per age band at the run instant.
WITH o AS (
  SELECT patient_id, CASE
      WHEN admitted_at IS NULL THEN 'unknown'
      WHEN round(date_diff('second', admitted_at, TIMESTAMP '2024-07-01 00:15:00') / 86400.0) < 15 THEN 'under_risk'
      WHEN round(date_diff('second', admitted_at, TIMESTAMP '2024-07-01 00:15:00') / 86400.0) < 30 THEN 'risk'
      WHEN round(date_diff('second', admitted_at, TIMESTAMP '2024-07-01 00:15:00') / 86400.0) < 60 THEN 'long'
      ELSE 'very_long' END AS band
  FROM encounters WHERE stay_type = 'I' AND discharge_date IS NULL
), bands(band) AS (VALUES ('under_risk'), ('risk'), ('long'), ('very_long'), ('unknown'))
SELECT b.band, count(o.patient_id)::BIGINT AS stays, count(DISTINCT o.patient_id)::BIGINT AS patients
FROM bands b LEFT JOIN o ON o.band = b.band GROUP BY b.band
