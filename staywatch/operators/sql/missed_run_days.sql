-- Days from the first run to yesterday with no successful attempt.
WITH days AS (
  SELECT r::DATE AS run_date FROM range(
    (SELECT min(CAST(as_of AS DATE)) FROM run_history)::TIMESTAMP,
    TIMESTAMP '2024-06-30' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(r)
), h AS (
  SELECT CAST(as_of AS DATE) AS run_date, count(*) AS attempts, count(*) FILTER (WHERE status = 'ok') AS ok,
         arg_max(status, (started_at, run_id)) AS last_status
  FROM run_history GROUP BY 1
)
SELECT d.run_date, coalesce(h.attempts, 0)::BIGINT AS attempts, h.last_status
FROM days d LEFT JOIN h USING (run_date) WHERE coalesce(h.ok, 0) = 0
