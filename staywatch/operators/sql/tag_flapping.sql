-- Additions made at most seven days after the latest earlier removal of the same patient and category.
WITH ev AS (
  SELECT audit_id, patient_id, category, occurred_at, upper(trim(event)) AS ev
  FROM tag_log WHERE upper(trim(event)) IN ('INC', 'EXC') AND category IS NOT NULL
), w AS (
  SELECT *, max(CASE WHEN ev = 'EXC' THEN occurred_at END) OVER (
              PARTITION BY patient_id, category ORDER BY occurred_at, audit_id
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS removed_at
  FROM ev
)
SELECT patient_id, category, removed_at, occurred_at AS readded_at, audit_id AS inc_audit_id,
       date_diff('second', removed_at, occurred_at) / 3600.0 AS gap_hours
FROM w WHERE ev = 'INC' AND removed_at IS NOT NULL AND date_diff('second', removed_at, occurred_at) <= 604800
