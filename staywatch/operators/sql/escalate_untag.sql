-- Tags without risk tags of patients with any stay aged at least 30.
SELECT tag_id, patient_id, category FROM patient_tags t
WHERE NOT (coalesce(category = 46, false) AND EXISTS (
  SELECT 1 FROM encounters e WHERE e.patient_id = t.patient_id AND e.stay_type = 'I'
    AND round(date_diff('second', e.admitted_at, TIMESTAMP '2024-07-01 00:15:00') / 86400.0) >= 30))
