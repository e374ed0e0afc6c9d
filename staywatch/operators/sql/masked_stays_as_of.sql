-- Encounters as they stood at 2024-06-15 00:15:00.
SELECT stay_id, patient_id, stay_type, admitted_at,
       CASE WHEN coalesce(discharged_at, CAST(discharge_date AS TIMESTAMP)) > TIMESTAMP '2024-06-15 00:15:00' THEN NULL ELSE discharge_date END AS discharge_date,
       CASE WHEN coalesce(discharged_at, CAST(discharge_date AS TIMESTAMP)) > TIMESTAMP '2024-06-15 00:15:00' THEN NULL ELSE discharged_at END AS discharged_at
FROM encounters WHERE admitted_at IS NOT NULL AND admitted_at <= TIMESTAMP '2024-06-15 00:15:00'
