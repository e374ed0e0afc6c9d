-- Patients holding one category more than once.
SELECT patient_id, category, count(*)::BIGINT AS copies, list(tag_id ORDER BY tag_id) AS tag_ids
FROM patient_tags GROUP BY patient_id, category HAVING count(*) >= 2
