-- Per admission month, stays that reached the risk age while admitted and those that reached long stay.
WITH s AS (
  SELECT admitted_at, coalesce(discharged_at, CAST(discharge_date AS TIMESTAMP)) AS end_at,
         admitted_at + INTERVAL 1252800 SECOND AS risk_raw, admitted_at + INTERVAL 2548800 SECOND AS long_raw
  FROM encounters WHERE stay_type = 'I' AND admitted_at IS NOT NULL
), c AS (
  SELECT admitted_at,
    risk_raw <= TIMESTAMP '2024-07-01 00:15:00' AND (end_at IS NULL OR risk_raw < end_at) AS risk_ok,
    long_raw <= TIMESTAMP '2024-07-01 00:15:00' AND (end_at IS NULL OR long_raw < end_at) AS long_ok
  FROM s
)
SELECT date_trunc('month', admitted_at)::DATE AS month, count(*)::BIGINT AS reached_risk,
       count(*) FILTER (WHERE long_ok)::BIGINT AS reached_long,
       count(*) FILTER (WHERE long_ok) / count(*)::DOUBLE AS conversion
FROM c WHERE risk_ok GROUP BY 1
