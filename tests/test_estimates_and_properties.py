"""Sketch accuracy, age rounding and bookkeeping properties of a run."""

import datetime as dt
import os
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from staywatch import jobs
from staywatch.functions import age_days, aged
from staywatch.model import DEFAULT_AS_OF, Policy
from staywatch.operators.census import cohort, inpatient_stays
from staywatch.plans.nightly import nightly_run
from staywatch.sources import tables

T = DEFAULT_AS_OF


def within(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_distinct_patient_estimates(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    tags = tables.read_tags(spark, folder)
    exact = {r["category"]: r["n"] for r in tags.groupBy("category").agg(F.countDistinct("patient_id").alias("n")).collect()}
    got = {r["category"]: r["approx_patients"] for r in jobs.approx_distinct_tagged_patients(spark, folder).collect()}
    assert got.keys() == exact.keys()
    assert all(within(got[k], exact[k]) for k in exact)
    pairs = jobs.stay_tag_actions(spark, folder)
    exact = {r["action"]: r["n"] for r in pairs.groupBy("action").agg(F.countDistinct("patient_id").alias("n")).collect()}
    got = {r["action"]: r["approx_patients"] for r in jobs.approx_cohort_patients(spark, folder).collect()}
    assert got.keys() == exact.keys()
    assert all(within(got[k], exact[k]) for k in exact)


def test_age_quantiles_are_within_rank_error(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    stays = inpatient_stays(tables.read_encounters(spark, folder), Policy())
    xs = sorted(
        (T - r["admitted_at"]).total_seconds() / 86400
        for r in stays.where(F.col("discharge_date").isNull() & (F.col("admitted_at") <= F.lit(T.isoformat(sep=" ")).cast("timestamp_ntz"))).collect()
    )
    n = len(xs)
    for row in jobs.approx_open_age_quantiles(spark, folder).collect():
        ranks = [i + 1 for i, x in enumerate(xs) if abs(x - row["elapsed_days"]) < 1e-9]
        assert any(abs(r - row["quantile"] * n) <= 0.01 * n + 1 for r in ranks)


@settings(max_examples=25, deadline=None)
@given(st.integers(min_value=-40 * 86400, max_value=60 * 86400))
def test_age_rounds_half_away_from_zero_and_cutoff_agrees(spark, seconds):
    admitted = T - dt.timedelta(seconds=seconds)
    df = spark.createDataFrame([(admitted,)], "admitted_at timestamp_ntz")
    row = df.select(age_days("admitted_at", T).alias("age"), aged(T, 15).alias("r"), aged(T, 30).alias("p")).first()
    want = int((Decimal(seconds) / Decimal(86400)).quantize(Decimal(1), rounding=ROUND_HALF_UP))
    assert row["age"] == want
    assert row["r"] == (want >= 15) and row["p"] == (want >= 30)


def test_boundaries_of_the_risk_tier(spark):
    just = T - dt.timedelta(days=14, hours=12)
    rows = [(1, 1, "I", just, None, None), (2, 2, "I", just + dt.timedelta(seconds=1), None, None)]
    df = spark.createDataFrame(rows, "stay_id long, patient_id long, stay_type string, admitted_at timestamp_ntz, discharge_date date, discharged_at timestamp_ntz")
    assert [r["stay_id"] for r in cohort(df, T, Policy()).collect()] == [1]


def test_run_bookkeeping(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    tags = tables.read_tags(spark, folder)
    result = nightly_run(tables.read_encounters(spark, folder), tags, T, Policy())
    report = {r["phase"]: r for r in result.report.collect()}
    added = sum(r["tags_added"] for r in report.values())
    removed = sum(r["tags_removed"] for r in report.values())
    assert result.tags.count() == tags.count() - removed + added
    audit = result.audit
    assert audit.where(F.col("event") == "INC").count() == added
    assert audit.count() == sum(r["audit_rows"] for r in report.values())
    assert audit.select("audit_id").distinct().count() == audit.count()
    ids = [r["tag_id"] for r in result.tags.collect()]
    assert len(ids) == len(set(ids))


def test_results_do_not_depend_on_session_time_zone(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    names = ["pending_action_census", "stay_age", "tier_crossing_times", "daily_tier_occupancy", "masked_stays_as_of"]
    saved = spark.conf.get("spark.sql.session.timeZone")
    results = []
    try:
        for zone in ("UTC", "America/Sao_Paulo", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append({n: sorted(map(tuple, getattr(jobs, n)(spark, folder).collect())) for n in names})
    finally:
        spark.conf.set("spark.sql.session.timeZone", saved)
    assert results[0] == results[1] == results[2]
