-- Managed tags of patients with no open stay and no discharge yesterday.
SELECT t.tag_id, t.patient_id, t.category,
       (SELECT max(e.discharge_date) FROM encounters e WHERE e.patient_id = t.patient_id AND e.stay_type = 'I') AS last_discharge_date
FROM patient_tags t
WHERE t.category IN (46, 47) AND NOT EXISTS (
  SELECT 1 FROM encounters e WHERE e.patient_id = t.patient_id AND e.stay_type = 'I'
    AND (e.discharge_date IS NULL OR e.discharge_date = DATE '2024-06-30'))
