"""The nightly run on the shared tables equals its DuckDB formulation."""

import os
from collections import Counter

import pytest

from staywatch import jobs
from staywatch.plans import nightly_sql
from staywatch.sources import tables
from staywatch.testing import bag, duckdb_rows, diff

CASES = {
    "nightly_tag_run": nightly_sql.NIGHTLY_TAG_RUN_SQL,
    "nightly_tag_run_ungated": nightly_sql.NIGHTLY_TAG_RUN_UNGATED_SQL,
    "nightly_tag_run_open_only_escalation": nightly_sql.NIGHTLY_TAG_RUN_OPEN_ONLY_ESCALATION_SQL,
    "enrol_phase": nightly_sql.ENROL_PHASE_SQL,
    "escalate_phase": nightly_sql.ESCALATE_PHASE_SQL,
    "replace_phase": nightly_sql.REPLACE_PHASE_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_tags_after_run(spark, data_dir, folder, name):
    path = os.path.join(data_dir, folder)
    before = max(r["tag_id"] for r in tables.read_tags(spark, path).collect())
    got = [(r["tag_id"] if r["tag_id"] <= before else None, r["patient_id"], r["category"])
           for r in getattr(jobs, name)(spark, path).collect()]
    new_ids = [r for r in got if r[0] is None]
    _, want = duckdb_rows(path, CASES[name])
    assert bag(got) == bag(want)
    assert len(new_ids) == sum(1 for r in want if r[0] is None)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_and_audit(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    problem = diff(jobs.nightly_run_report(spark, path), path, nightly_sql.NIGHTLY_RUN_REPORT_SQL)
    assert problem is None, problem
    audit = jobs.nightly_run_audit(spark, path).collect()
    _, want = duckdb_rows(path, nightly_sql.NIGHTLY_RUN_AUDIT_SQL)
    assert Counter((r["patient_id"], r["category"], r["event"]) for r in audit) == Counter(map(tuple, want))
    ids = [r["audit_id"] for r in audit]
    assert len(ids) == len(set(ids))


def test_staging_export_matches_run(spark, data_dir):
    path = os.path.join(data_dir, "sf0.01")
    before = {r["tag_id"]: (r["patient_id"], r["category"]) for r in tables.read_tags(spark, path).collect()}
    _, after = duckdb_rows(path, nightly_sql.NIGHTLY_TAG_RUN_SQL)
    kept = {r[0] for r in after if r[0] is not None}
    rows = jobs.tag_staging_export(spark, path).collect()
    removed = {r["tag_id"]: (r["patient_id"], r["category"]) for r in rows if r["change"] == "removed"}
    assert removed == {k: v for k, v in before.items() if k not in kept}
    added = Counter((r["patient_id"], r["category"]) for r in rows if r["change"] == "added")
    assert added == Counter((r[1], r[2]) for r in after if r[0] is None)
    assert all(r["tag_id"] > max(before) for r in rows if r["change"] == "added")


def test_new_tag_ids_continue_after_largest_key(spark, data_dir):
    path = os.path.join(data_dir, "sf0.01")
    mark = max(r["tag_id"] for r in tables.read_tags(spark, path).collect())
    ids = sorted(r["tag_id"] for r in jobs.new_tag_ids(spark, path).collect())
    assert ids == list(range(mark + 1, mark + 1 + len(ids)))
    assert len(ids) == jobs.enrol_grant(spark, path).count()
