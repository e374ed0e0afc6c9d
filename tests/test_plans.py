"""Plan shape: filters reach the scan, no Python UDFs, no Cartesian products."""

import os

import pytest

from staywatch import jobs

LAZY_JOBS = [
    "pending_action_census", "stay_tag_actions", "long_stay_cohort", "stay_tier", "left_yesterday_stays",
    "tier_crossing_times", "discharge_events", "discharge_untag", "enrol_grant", "escalate_events",
    "escalate_untag", "escalate_grant", "replace_events", "replace_untag", "replace_grant", "stranded_tags",
    "patient_stay_summary", "daily_tier_occupancy", "tag_dwell_times", "tag_log_reconciliation",
    "encounter_quality_profile", "monthly_long_stay_rate", "approx_cohort_patients", "approx_open_age_quantiles",
    "missed_run_days", "resume_after_stop", "late_change_report", "encounter_quarantine",
]


def plan_text(df):
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_python_or_cartesian(spark, data_dir, name):
    text = plan_text(getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, f"{name} plan has {bad}"


def test_age_threshold_reaches_the_scan(spark, data_dir):
    text = plan_text(jobs.enrol_grant(spark, os.path.join(data_dir, "sf0.001")))
    assert "LessThanOrEqual(admitted_at,2024-06-16T12:15)" in text
    assert "IsNull(discharge_date)" in text


def test_census_aggregates_before_the_join(spark, data_dir):
    text = plan_text(jobs.pending_action_census(spark, os.path.join(data_dir, "sf0.001")))
    assert text.count("HashAggregate") >= 6


def test_scan_reads_only_used_columns(spark, data_dir):
    text = plan_text(jobs.left_yesterday_stays(spark, os.path.join(data_dir, "sf0.001")))
    assert "ReadSchema: struct<stay_id:bigint,patient_id:bigint,stay_type:string,discharge_date:date,discharged_at" in text
