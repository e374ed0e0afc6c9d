-- Tags whose patient has no encounter.
SELECT tag_id, patient_id, category FROM patient_tags t
WHERE NOT EXISTS (SELECT 1 FROM encounters e WHERE e.patient_id = t.patient_id)
