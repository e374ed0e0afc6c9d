-- Tiers reached while admitted by the feed's clock, after the whole change feed.
WITH v AS (
  SELECT stay_id, updated_at AS v_at, 0 AS v_change, NULL::BIGINT AS v_id, false AS deleted,
         patient_id, stay_type, admitted_at, discharge_date, discharged_at FROM encounters
  UNION ALL
  SELECT DISTINCT stay_id, changed_at, 1, change_id, op = 'delete',
         patient_id, stay_type, admitted_at, discharge_date, discharged_at FROM encounter_changes
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY stay_id ORDER BY v_at DESC, v_change DESC, v_id DESC NULLS LAST) AS rn FROM v
), merged AS (
  SELECT stay_id, patient_id, stay_type, admitted_at, discharge_date, discharged_at, v_at AS updated_at
  FROM ranked WHERE rn = 1 AND NOT deleted
), clock AS (SELECT max(changed_at) AS w FROM encounter_changes), s AS (
  SELECT stay_id, patient_id, admitted_at, coalesce(discharged_at, CAST(discharge_date AS TIMESTAMP)) AS end_at
  FROM merged WHERE stay_type = 'I' AND admitted_at IS NOT NULL
), c AS (
  SELECT stay_id, patient_id, 46 AS tier, admitted_at + INTERVAL 1252800 SECOND AS crossed_at, end_at FROM s
  UNION ALL
  SELECT stay_id, patient_id, 47, admitted_at + INTERVAL 2548800 SECOND, end_at FROM s
)
SELECT stay_id, patient_id, tier, crossed_at FROM c
WHERE crossed_at <= (SELECT w FROM clock) AND (end_at IS NULL OR end_at > crossed_at)
