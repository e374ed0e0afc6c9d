-- Readable log rows in the audit layout.
SELECT audit_id, patient_id, category, upper(trim(event)) AS event, occurred_at, actor, CAST(occurred_at AS DATE) AS run_date
FROM tag_log WHERE upper(trim(event)) IN ('INC', 'EXC')
