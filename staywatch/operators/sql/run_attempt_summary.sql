-- Attempts per month by status, days run to ok, days run to ok more than once.
WITH d AS (
  SELECT CAST(as_of AS DATE) AS day, count(*) AS attempts,
         count(*) FILTER (WHERE status = 'ok') AS ok,
         count(*) FILTER (WHERE status = 'failed') AS failed,
         count(*) FILTER (WHERE status = 'running') AS running
  FROM run_history GROUP BY 1
)
SELECT date_trunc('month', day)::DATE AS month, sum(attempts)::BIGINT AS attempts, sum(ok)::BIGINT AS ok,
       sum(failed)::BIGINT AS failed, sum(running)::BIGINT AS running,
       count(*) FILTER (WHERE ok >= 1)::BIGINT AS days_ok, count(*) FILTER (WHERE ok >= 2)::BIGINT AS days_repeated
FROM d GROUP BY 1
