-- Tags without foreign tags of patients with an open stay aged at least 15.
SELECT tag_id, patient_id, category FROM patient_tags t
WHERE NOT (coalesce(category NOT IN (46, 47), false) AND EXISTS (
  SELECT 1 FROM encounters e WHERE e.patient_id = t.patient_id AND e.stay_type = 'I'
    AND e.discharge_date IS NULL
    AND round(date_diff('second', e.admitted_at, TIMESTAMP '2024-07-01 00:15:00') / 86400.0) >= 15))
