-- Chance of going on to the long-stay age from the leaving rate at each age, summed up by day.
WITH s AS (
  SELECT admitted_at, coalesce(discharged_at, CAST(discharge_date AS TIMESTAMP)) AS e
  FROM encounters WHERE stay_type = 'I' AND admitted_at <= TIMESTAMP '2024-07-01 00:15:00'
), a AS (
  SELECT admitted_at, e IS NULL OR e > TIMESTAMP '2024-07-01 00:15:00' AS open,
         round(date_diff('second', admitted_at, CASE WHEN e <= TIMESTAMP '2024-07-01 00:15:00' THEN greatest(e, admitted_at)
                                                     ELSE TIMESTAMP '2024-07-01 00:15:00' END) / 86400.0)::INT AS age
  FROM s
), rates AS (
  SELECT j, coalesce((SELECT count(*) FILTER (NOT open AND age = j) / nullif(count(*), 0)::DOUBLE FROM a WHERE age >= j), 0) AS h
  FROM range(0, 30) r(j)
), chances AS (
  SELECT x.j AS age, product(1 - y.h) AS chance FROM rates x JOIN rates y ON y.j >= x.j GROUP BY x.j
), expected AS (
  SELECT CAST(admitted_at + INTERVAL 708 HOUR AS DATE) AS day, count(*) AS due, sum(chance) AS expected
  FROM a JOIN chances USING (age) WHERE open GROUP BY 1
)
SELECT d::DATE AS day, coalesce(due, 0)::BIGINT AS due, coalesce(expected, 0)::DOUBLE AS expected
FROM range(TIMESTAMP '2024-07-01', TIMESTAMP '2024-08-01', INTERVAL 1 DAY) r(d) LEFT JOIN expected ON expected.day = d::DATE
