-- Tags without the managed tags of patients discharged yesterday.
SELECT tag_id, patient_id, category FROM patient_tags t
WHERE NOT (coalesce(category IN (46, 47), false) AND EXISTS (
  SELECT 1 FROM encounters e WHERE e.patient_id = t.patient_id AND e.stay_type = 'I'
    AND e.discharge_date = DATE '2024-06-30'))
