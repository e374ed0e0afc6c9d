-- Due tags by the changes received until each night, and by all changes, where they differ.
WITH nights AS (
  SELECT d::DATE AS day, d::TIMESTAMP + INTERVAL 15 MINUTE AS t
  FROM range(TIMESTAMP '2024-07-01', TIMESTAMP '2024-07-09', INTERVAL 1 DAY) r(d)
), versions AS (
  SELECT stay_id, updated_at AS v_at, -1 AS v_id, false AS deleted, TIMESTAMP '1970-01-01' AS received_at,
         patient_id, stay_type, admitted_at, discharge_date, discharged_at FROM encounters
  UNION ALL
  SELECT stay_id, changed_at, change_id, op = 'delete', received_at,
         patient_id, stay_type, admitted_at, discharge_date, discharged_at FROM encounter_changes
), known AS (
  SELECT day, t, v.* FROM nights JOIN versions v ON received_at <= t
  QUALIFY row_number() OVER (PARTITION BY day, stay_id ORDER BY v_at DESC, v_id DESC) = 1
), final AS (
  SELECT * FROM versions QUALIFY row_number() OVER (PARTITION BY stay_id ORDER BY v_at DESC, v_id DESC) = 1
), opened AS (
  SELECT day, t, patient_id, admitted_at, true AS is_known FROM known
  WHERE NOT deleted AND stay_type = 'I' AND discharge_date IS NULL
  UNION ALL
  SELECT day, t, patient_id, admitted_at, false FROM nights JOIN final ON admitted_at <= t
  WHERE NOT deleted AND stay_type = 'I'
    AND (discharge_date IS NULL OR coalesce(discharged_at, CAST(discharge_date AS TIMESTAMP)) > t)
), oldest AS (
  SELECT day, patient_id, is_known, max(date_diff('second', admitted_at, t) / 86400.0) AS age FROM opened GROUP BY ALL
), due AS (
  SELECT day, patient_id,
         max(CASE WHEN age >= 29.5 THEN 47 WHEN age >= 14.5 THEN 46 END) FILTER (is_known) AS known,
         max(CASE WHEN age >= 29.5 THEN 47 WHEN age >= 14.5 THEN 46 END) FILTER (NOT is_known) AS actual
  FROM oldest GROUP BY ALL
)
SELECT * FROM due WHERE known IS DISTINCT FROM actual
