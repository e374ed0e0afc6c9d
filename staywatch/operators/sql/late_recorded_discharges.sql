-- Inpatient discharges recorded more than a day late.
SELECT stay_id, patient_id, discharged_at, updated_at,
       date_diff('second', discharged_at, updated_at) / 3600.0 AS delay_hours
FROM encounters
WHERE stay_type = 'I' AND discharged_at IS NOT NULL AND date_diff('second', discharged_at, updated_at) > 86400
