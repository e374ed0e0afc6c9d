-- Pending-action census of the merged encounters at the feed's latest commit time.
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
), clock AS (SELECT max(changed_at) AS w FROM encounter_changes), stays AS (
  SELECT stay_id, patient_id, discharge_date, discharge_date IS NULL AS is_open,
         round(date_diff('second', admitted_at, (SELECT w FROM clock)) / 86400.0) AS age
  FROM merged WHERE stay_type = 'I'
), cohort AS (
  SELECT * FROM stays
  WHERE age >= 15 AND (is_open OR discharge_date = CAST((SELECT w FROM clock) AS DATE) - 1)
)
SELECT CASE
         WHEN t.category IS NULL AND c.is_open THEN 'I'
         WHEN t.category = 46 AND c.age >= 30 THEN 'U'
         WHEN t.category IS NOT NULL AND NOT c.is_open THEN 'D'
         WHEN t.category NOT IN (46, 47) AND c.is_open THEN 'A'
         ELSE 'NA' END AS action, count(*)::BIGINT AS n
FROM cohort c LEFT JOIN patient_tags t ON c.patient_id = t.patient_id GROUP BY 1
