-- First-in first-out pairing of logged additions with the removals that closed them.
WITH ev AS (
  SELECT audit_id, patient_id, category, occurred_at,
         CASE WHEN upper(trim(event)) = 'INC' THEN 1 ELSE -1 END AS delta
  FROM tag_log WHERE upper(trim(event)) IN ('INC', 'EXC') AND category IS NOT NULL
), walk AS (
  SELECT *,
    sum(delta) OVER w AS s,
    sum(CASE WHEN delta = 1 THEN 1 ELSE 0 END) OVER w AS incs,
    sum(CASE WHEN delta = -1 THEN 1 ELSE 0 END) OVER w AS excs,
    least(0, coalesce(min(s0) OVER (PARTITION BY patient_id, category ORDER BY occurred_at, audit_id
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) AS prev_min
  FROM (SELECT *, sum(delta) OVER (PARTITION BY patient_id, category ORDER BY occurred_at, audit_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS s0 FROM ev) x
  WINDOW w AS (PARTITION BY patient_id, category ORDER BY occurred_at, audit_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), adds AS (
  SELECT audit_id, patient_id, category, occurred_at, incs AS k FROM walk WHERE delta = 1
), closes AS (
  SELECT patient_id, category, occurred_at, excs + prev_min AS k FROM walk WHERE delta = -1 AND s >= prev_min
)
SELECT a.audit_id AS inc_audit_id, a.patient_id, a.category, a.occurred_at AS added_at, c.occurred_at AS removed_at,
       date_diff('second', a.occurred_at, c.occurred_at) / 86400.0 AS dwell_days
FROM adds a LEFT JOIN closes c ON a.patient_id = c.patient_id AND a.category = c.category AND a.k = c.k
