-- Encounters the ingest accepts.
SELECT * FROM encounters
WHERE admitted_at IS NOT NULL
  AND NOT coalesce(discharged_at < admitted_at, false)
  AND NOT coalesce(discharge_date < CAST(admitted_at AS DATE), false)
