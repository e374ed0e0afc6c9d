-- Logged additions and removals per day, event and category.
SELECT CAST(occurred_at AS DATE) AS day, upper(trim(event)) AS event, category,
       count(*)::BIGINT AS events, count(DISTINCT patient_id)::BIGINT AS patients
FROM tag_log WHERE upper(trim(event)) IN ('INC', 'EXC')
GROUP BY 1, 2, 3
