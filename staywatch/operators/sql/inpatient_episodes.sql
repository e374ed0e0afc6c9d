-- Islands of inpatient stays with gaps of at most a day, found by a running latest end.
WITH s AS (
  SELECT stay_id, patient_id, admitted_at, coalesce(discharged_at, CAST(discharge_date AS TIMESTAMP)) AS e
  FROM encounters WHERE stay_type = 'I' AND admitted_at <= TIMESTAMP '2024-07-01 00:15:00'
), c AS (
  SELECT stay_id, patient_id, admitted_at,
         CASE WHEN e <= TIMESTAMP '2024-07-01 00:15:00' THEN greatest(e, admitted_at) END AS e FROM s
), m AS (
  SELECT *, max(coalesce(e, TIMESTAMP '9999-01-01')) OVER (PARTITION BY patient_id ORDER BY admitted_at, stay_id
         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest FROM c
), n AS (
  SELECT *, sum(CASE WHEN admitted_at <= latest + INTERVAL 24 HOUR THEN 0 ELSE 1 END)
         OVER (PARTITION BY patient_id ORDER BY admitted_at, stay_id ROWS UNBOUNDED PRECEDING) AS episode FROM m
), g AS (
  SELECT patient_id, min(admitted_at) AS started_at, CASE WHEN count(*) = count(e) THEN max(e) END AS ended_at, count(*) AS stays,
         max(date_diff('second', admitted_at, coalesce(e, TIMESTAMP '2024-07-01 00:15:00'))) AS longest
  FROM n GROUP BY patient_id, episode
)
SELECT patient_id, started_at, ended_at, stays,
       round(date_diff('second', started_at, coalesce(ended_at, TIMESTAMP '2024-07-01 00:15:00')) / 86400.0)::INT AS age,
       round(longest / 86400.0)::INT AS longest_stay_age
FROM g
