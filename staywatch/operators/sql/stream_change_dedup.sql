-- One row per distinct change record.
SELECT DISTINCT change_id, stay_id, patient_id, op, changed_at, received_at, stay_type, admitted_at, discharge_date, discharged_at
FROM encounter_changes
