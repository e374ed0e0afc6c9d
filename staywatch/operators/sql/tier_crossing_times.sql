-- Instants an inpatient stay reached each tier while admitted, by the run instant.
WITH s AS (
  SELECT stay_id, patient_id,
         admitted_at + INTERVAL 1252800 SECOND AS risk_raw,
         admitted_at + INTERVAL 2548800 SECOND AS long_raw,
         coalesce(discharged_at, CAST(discharge_date AS TIMESTAMP)) AS end_at
  FROM encounters WHERE stay_type = 'I' AND admitted_at IS NOT NULL
), c AS (
  SELECT stay_id, patient_id,
    CASE WHEN risk_raw <= TIMESTAMP '2024-07-01 00:15:00' AND (end_at IS NULL OR risk_raw < end_at) THEN risk_raw END AS risk_at,
    CASE WHEN long_raw <= TIMESTAMP '2024-07-01 00:15:00' AND (end_at IS NULL OR long_raw < end_at) THEN long_raw END AS long_at
  FROM s
)
SELECT * FROM c WHERE risk_at IS NOT NULL
