-- Versions of each stay from the snapshot and the change feed, each valid until the next.
WITH v AS (
  SELECT stay_id, updated_at AS v_at, 0 AS v_change, NULL::BIGINT AS v_id, false AS deleted,
         patient_id, stay_type, admitted_at, discharge_date, discharged_at FROM encounters
  UNION ALL
  SELECT DISTINCT stay_id, changed_at, 1, change_id, op = 'delete',
         patient_id, stay_type, admitted_at, discharge_date, discharged_at FROM encounter_changes
), counted AS (
  SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY stay_id, v_at ORDER BY v_change DESC, v_id DESC NULLS LAST) = 1
), periods AS (
  SELECT *, lead(v_at) OVER (PARTITION BY stay_id ORDER BY v_at) AS valid_to FROM counted
)
SELECT stay_id, v_at AS valid_from, valid_to, patient_id, stay_type, admitted_at, discharge_date, discharged_at
FROM periods WHERE NOT deleted
