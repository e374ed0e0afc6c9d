-- Inpatient stays discharged the day before the run.
SELECT stay_id, patient_id, discharge_date, discharged_at
FROM encounters WHERE stay_type = 'I' AND discharge_date = DATE '2024-06-30'
