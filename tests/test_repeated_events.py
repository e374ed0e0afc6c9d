"""A placeholder patient's equal audit events are written once and read back in full."""

import datetime as dt

from pyspark.sql import functions as F

from staywatch.model import ENCOUNTERS, TAGS
from staywatch.operators.taglog import event_differences
from staywatch.plans.job import run_and_write
from staywatch.plans.store import TagStore

T = dt.datetime(2024, 7, 1, 0, 15)
LEFT_AT = dt.datetime(2024, 6, 30, 12)


def run(spark, root, left=30, risk=40, long=5):
    """One run for a patient with many stays that ended yesterday and many tags."""
    stays = [(i, 999, "I", T - dt.timedelta(days=20), LEFT_AT.date(), LEFT_AT, T) for i in range(left)]
    tags = [(i, 999, 46 if i < risk else 47) for i in range(risk + long)]
    store = TagStore(spark, f"{root}/store")
    run_and_write(spark.createDataFrame(stays, ENCOUNTERS), spark.createDataFrame(tags, TAGS), T, store, audit_high_water=7)
    return store


def test_events_of_many_stays_and_tags_are_not_multiplied_on_disk(spark, scratch):
    store = run(spark, scratch)
    day = T.date()
    written = spark.read.parquet(store.attempt_dir("audit", day, store.finished_attempt(day)))
    assert written.count() == 30 * 2
    audit = store.read_audit(day)
    assert sorted(row["audit_id"] for row in audit.collect()) == list(range(8, 8 + 30 * 45))
    counts = {row["category"]: row["count"] for row in audit.where(F.col("occurred_at") == F.lit(LEFT_AT)).groupBy("category").count().collect()}
    assert counts == {46: 30 * 40, 47: 30 * 5}
    assert {row["phase"]: row["audit_rows"] for row in store.read_report(day).collect()}["D"] == 30 * 45
    assert store.read_tags(day).count() == 0


def test_differences_from_the_log_count_repeated_events(spark, scratch):
    store = run(spark, scratch)
    logged = [(i, 47, LEFT_AT, "svc", "EXC", 999) for i in range(150)]
    log = spark.createDataFrame(logged, "audit_id long, category int, occurred_at timestamp_ntz, actor string, event string, patient_id long")
    for audit in (store.read_audit_groups(), store.read_audit()):
        found = event_differences(audit, log, LEFT_AT.date(), LEFT_AT.date()).collect()
        assert [tuple(row) for row in found] == [(LEFT_AT.date(), 999, 46, "EXC", 1200, 0)]
