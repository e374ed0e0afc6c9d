-- Days after the last successful run up to the run day.
WITH h AS (
  SELECT CAST(as_of AS DATE) AS run_date, count(*) AS attempts,
         arg_max(status, (started_at, run_id)) AS last_status
  FROM run_history GROUP BY 1
), start AS (
  SELECT coalesce((SELECT max(CAST(as_of AS DATE)) FROM run_history WHERE status = 'ok') + 1,
                  (SELECT min(CAST(as_of AS DATE)) FROM run_history)) AS first_day
), days AS (
  SELECT r::DATE AS run_date FROM range((SELECT first_day FROM start)::TIMESTAMP,
                                        TIMESTAMP '2024-07-01' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(r)
)
SELECT d.run_date, d.run_date::TIMESTAMP + INTERVAL 15 MINUTE AS as_of,
       coalesce(h.attempts, 0)::BIGINT AS attempts, h.last_status
FROM days d LEFT JOIN h USING (run_date) ORDER BY d.run_date
