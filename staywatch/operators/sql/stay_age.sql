-- Elapsed days and rounded age of every encounter at the run instant.
SELECT stay_id,
       date_diff('second', admitted_at, TIMESTAMP '2024-07-01 00:15:00') / 86400.0 AS elapsed_days,
       round(date_diff('second', admitted_at, TIMESTAMP '2024-07-01 00:15:00') / 86400.0)::INT AS age
FROM encounters
