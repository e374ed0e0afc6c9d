-- Encounters the ingest rejects, with the first rule broken.
SELECT stay_id, patient_id, reason FROM (
  SELECT stay_id, patient_id, CASE
    WHEN admitted_at IS NULL THEN 'missing_admission'
    WHEN discharged_at < admitted_at THEN 'discharged_before_admission'
    WHEN discharge_date < CAST(admitted_at AS DATE) THEN 'discharge_date_before_admission' END AS reason
  FROM encounters) WHERE reason IS NOT NULL
