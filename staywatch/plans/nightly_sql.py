"""The nightly run at 2024-07-01 00:15:00 written as DuckDB SQL, for tests.

Each step is a CTE over the previous step's tags; a phase's CTEs apply only
when its gate is open.  New tags carry a null ``tag_id`` (their keys are
open), so comparisons with the Spark run null out keys above the input's
largest key.
"""

from __future__ import annotations


def _run_ctes(gated: bool, open_only: bool) -> str:
    gate = (lambda p: f"(SELECT {p} FROM gates)") if gated else (lambda p: "true")
    u2_scope = "is_open AND age >= 30" if open_only else "age >= 30"
    return f"""
WITH s AS (
  SELECT stay_id, patient_id, discharge_date, discharge_date IS NULL AS is_open,
         round(date_diff('second', admitted_at, TIMESTAMP '2024-07-01 00:15:00') / 86400.0) AS age
  FROM encounters WHERE stay_type = 'I'
), census AS (
  SELECT CASE
           WHEN t.category IS NULL AND c.is_open THEN 'I'
           WHEN t.category = 46 AND c.age >= 30 THEN 'U'
           WHEN t.category IS NOT NULL AND NOT c.is_open THEN 'D'
           WHEN t.category NOT IN (46, 47) AND c.is_open THEN 'A'
           ELSE 'NA' END AS action, count(*) AS n
  FROM s c LEFT JOIN patient_tags t ON c.patient_id = t.patient_id
  WHERE c.age >= 15 AND (c.is_open OR c.discharge_date = DATE '2024-06-30')
  GROUP BY 1
), gates AS (
  SELECT coalesce(bool_or(action = 'D'), false) AS d, coalesce(bool_or(action = 'I'), false) AS i,
         coalesce(bool_or(action = 'U'), false) AS u, coalesce(bool_or(action = 'A'), false) AS a
  FROM census
), t0 AS (
  SELECT tag_id, patient_id, category FROM patient_tags
), d_ev AS (
  SELECT t.patient_id, t.category FROM s JOIN t0 t ON s.patient_id = t.patient_id
  WHERE {gate('d')} AND s.discharge_date = DATE '2024-06-30' AND t.category IN (46, 47)
), t1 AS (
  SELECT * FROM t0 WHERE NOT ({gate('d')} AND coalesce(category IN (46, 47), false)
    AND patient_id IN (SELECT patient_id FROM s WHERE discharge_date = DATE '2024-06-30'))
), i_add AS (
  SELECT NULL::BIGINT AS tag_id, patient_id, CASE WHEN age >= 30 THEN 47 ELSE 46 END AS category FROM s
  WHERE {gate('i')} AND is_open AND age >= 15 AND patient_id NOT IN (SELECT patient_id FROM t1)
), t2 AS (
  SELECT * FROM t1 UNION ALL SELECT * FROM i_add
), u_ev AS (
  SELECT patient_id, 46 AS category FROM s
  WHERE {gate('u')} AND is_open AND age >= 30 AND patient_id IN (SELECT patient_id FROM t2 WHERE category = 46)
), t3a AS (
  SELECT * FROM t2 WHERE NOT ({gate('u')} AND coalesce(category = 46, false)
    AND patient_id IN (SELECT patient_id FROM s WHERE {u2_scope}))
), u_add AS (
  SELECT NULL::BIGINT AS tag_id, patient_id, 47 AS category FROM s
  WHERE {gate('u')} AND is_open AND age >= 30 AND patient_id NOT IN (SELECT patient_id FROM t3a WHERE category = 47)
), t3 AS (
  SELECT * FROM t3a UNION ALL SELECT * FROM u_add
), a_ev AS (
  SELECT patient_id, category FROM t3
  WHERE {gate('a')} AND category NOT IN (46, 47)
    AND patient_id IN (SELECT patient_id FROM s WHERE is_open AND age >= 15)
), t4a AS (
  SELECT * FROM t3 WHERE NOT ({gate('a')} AND coalesce(category NOT IN (46, 47), false)
    AND patient_id IN (SELECT patient_id FROM s WHERE is_open AND age >= 15))
), a_add AS (
  SELECT NULL::BIGINT AS tag_id, patient_id, CASE WHEN age >= 30 THEN 47 ELSE 46 END AS category FROM s
  WHERE {gate('a')} AND is_open AND age >= 15
    AND patient_id NOT IN (SELECT patient_id FROM t4a WHERE category IN (46, 47))
), t4 AS (
  SELECT * FROM t4a UNION ALL SELECT * FROM a_add
)"""


def _tags_after(gated: bool, open_only: bool) -> str:
    return _run_ctes(gated, open_only) + "\nSELECT tag_id, patient_id, category FROM t4\n"


#: Tags after the gated run (new tags with a null key).
NIGHTLY_TAG_RUN_SQL = _tags_after(gated=True, open_only=False)
#: Tags after the run with every phase forced on.
NIGHTLY_TAG_RUN_UNGATED_SQL = _tags_after(gated=False, open_only=False)
#: Tags after the gated run that removes risk tags only for open long stays.
NIGHTLY_TAG_RUN_OPEN_ONLY_ESCALATION_SQL = _tags_after(gated=True, open_only=True)

#: Audit rows of the gated run, without keys: patient, category, event, instant.
NIGHTLY_RUN_AUDIT_SQL = _run_ctes(True, False) + """
SELECT patient_id, category, 'EXC' AS event FROM d_ev
UNION ALL SELECT patient_id, category, 'INC' FROM i_add
UNION ALL SELECT patient_id, category, 'EXC' FROM u_ev
UNION ALL SELECT patient_id, category, 'INC' FROM u_add
UNION ALL SELECT patient_id, category, 'EXC' FROM a_ev
UNION ALL SELECT patient_id, category, 'INC' FROM a_add
"""

#: One row per phase of the gated run: gate, planned count, tags added and removed, audit rows.
NIGHTLY_RUN_REPORT_SQL = _run_ctes(True, False) + """
, phases(phase, pos) AS (VALUES ('D', 1), ('I', 2), ('U', 3), ('A', 4))
SELECT p.phase,
       coalesce(c.n, 0) > 0 AS ran,
       coalesce(c.n, 0)::BIGINT AS planned,
       (CASE p.phase WHEN 'I' THEN (SELECT count(*) FROM i_add) WHEN 'U' THEN (SELECT count(*) FROM u_add)
                     WHEN 'A' THEN (SELECT count(*) FROM a_add) ELSE 0 END)::BIGINT AS tags_added,
       (CASE p.phase WHEN 'D' THEN (SELECT count(*) FROM t0) - (SELECT count(*) FROM t1)
                     WHEN 'U' THEN (SELECT count(*) FROM t2) - (SELECT count(*) FROM t3a)
                     WHEN 'A' THEN (SELECT count(*) FROM t3) - (SELECT count(*) FROM t4a) ELSE 0 END)::BIGINT AS tags_removed,
       (CASE p.phase WHEN 'D' THEN (SELECT count(*) FROM d_ev) WHEN 'I' THEN (SELECT count(*) FROM i_add)
                     WHEN 'U' THEN (SELECT count(*) FROM u_ev) + (SELECT count(*) FROM u_add)
                     ELSE (SELECT count(*) FROM a_ev) + (SELECT count(*) FROM a_add) END)::BIGINT AS audit_rows
FROM phases p LEFT JOIN census c ON c.action = p.phase
ORDER BY p.pos
"""


_STAYS = """
WITH s AS (
  SELECT stay_id, patient_id, discharge_date, discharge_date IS NULL AS is_open,
         round(date_diff('second', admitted_at, TIMESTAMP '2024-07-01 00:15:00') / 86400.0) AS age
  FROM encounters WHERE stay_type = 'I'
)"""

#: Tags after the enrol phase alone (new tags with a null key).
ENROL_PHASE_SQL = _STAYS + """
SELECT tag_id, patient_id, category FROM patient_tags
UNION ALL
SELECT NULL::BIGINT, patient_id, CASE WHEN age >= 30 THEN 47 ELSE 46 END FROM s
WHERE is_open AND age >= 15 AND patient_id NOT IN (SELECT patient_id FROM patient_tags)
"""

#: Tags after the escalate phase alone (new tags with a null key).
ESCALATE_PHASE_SQL = _STAYS + """, kept AS (
  SELECT tag_id, patient_id, category FROM patient_tags
  WHERE NOT (coalesce(category = 46, false) AND patient_id IN (SELECT patient_id FROM s WHERE age >= 30))
)
SELECT * FROM kept
UNION ALL
SELECT NULL::BIGINT, patient_id, 47 FROM s
WHERE is_open AND age >= 30 AND patient_id NOT IN (SELECT patient_id FROM kept WHERE category = 47)
"""

#: Tags after the replace phase alone (new tags with a null key).
REPLACE_PHASE_SQL = _STAYS + """, kept AS (
  SELECT tag_id, patient_id, category FROM patient_tags
  WHERE NOT (coalesce(category NOT IN (46, 47), false)
             AND patient_id IN (SELECT patient_id FROM s WHERE is_open AND age >= 15))
)
SELECT * FROM kept
UNION ALL
SELECT NULL::BIGINT, patient_id, CASE WHEN age >= 30 THEN 47 ELSE 46 END FROM s
WHERE is_open AND age >= 15 AND patient_id NOT IN (SELECT patient_id FROM kept WHERE category IN (46, 47))
"""
