-- Rows failing each data-quality check.
SELECT * FROM (VALUES
  ('stay_type_null', (SELECT count(*) FROM encounters WHERE stay_type IS NULL)),
  ('stay_type_unknown', (SELECT count(*) FROM encounters WHERE stay_type NOT IN ('I', 'A', 'U', 'E'))),
  ('admission_missing', (SELECT count(*) FROM encounters WHERE admitted_at IS NULL)),
  ('admission_after_run', (SELECT count(*) FROM encounters WHERE admitted_at > TIMESTAMP '2024-07-01 00:15:00')),
  ('discharge_before_admission', (SELECT count(*) FROM encounters WHERE discharged_at < admitted_at)),
  ('date_without_time', (SELECT count(*) FROM encounters WHERE discharge_date IS NOT NULL AND discharged_at IS NULL)),
  ('time_without_date', (SELECT count(*) FROM encounters WHERE discharge_date IS NULL AND discharged_at IS NOT NULL)),
  ('date_mismatch', (SELECT count(*) FROM encounters WHERE discharge_date <> CAST(discharged_at AS DATE))),
  ('late_record', (SELECT count(*) FROM encounters WHERE date_diff('second', discharged_at, updated_at) > 86400))
) AS v("check", failing)
