-- Latest version per stay from the snapshot and the change feed; deletes removed.
WITH v AS (
  SELECT stay_id, updated_at AS v_at, 0 AS v_change, NULL::BIGINT AS v_id, false AS deleted,
         patient_id, stay_type, admitted_at, discharge_date, discharged_at FROM encounters
  UNION ALL
  SELECT DISTINCT stay_id, changed_at, 1, change_id, op = 'delete',
         patient_id, stay_type, admitted_at, discharge_date, discharged_at FROM encounter_changes
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY stay_id ORDER BY v_at DESC, v_change DESC, v_id DESC NULLS LAST) AS rn FROM v
)
SELECT stay_id, patient_id, stay_type, admitted_at, discharge_date, discharged_at, v_at AS updated_at
FROM ranked WHERE rn = 1 AND NOT deleted
