"""Sources, sinks and the run store: schemas, refusals, marks, backfill and resume."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from staywatch.model import ENCOUNTERS, Policy
from staywatch.operators.history import masked_stays_as_of
from staywatch.plans import job
from staywatch.plans.nightly import nightly_run
from staywatch.plans.store import RunDateTaken, TagStore
from staywatch.sources import ingest, tables
from tests import fixtures as fx


def test_reader_rejects_missing_and_mistyped_columns(spark, scratch):
    path = os.path.join(scratch, "bad.parquet")
    fx.encounters(spark).drop("updated_at").withColumn("stay_id", F.col("stay_id").cast("string")).write.parquet(path)
    with pytest.raises(tables.SchemaMismatch) as err:
        tables.read_table(spark, path, ENCOUNTERS)
    assert "missing column updated_at" in str(err.value) and "stay_id" in str(err.value)


def test_ingest_splits_input_without_loss(spark, scratch):
    rows = [
        (1, 10, "I", None, None, None, dt.datetime(2024, 1, 1)),
        (2, 10, "I", dt.datetime(2024, 1, 5), dt.date(2024, 1, 6), dt.datetime(2024, 1, 4), dt.datetime(2024, 1, 6)),
        (3, 11, " i", dt.datetime(2024, 1, 5, 8), dt.date(2024, 1, 4), None, dt.datetime(2024, 1, 6)),
        (4, 12, "A", dt.datetime(2024, 9, 5), None, None, dt.datetime(2024, 1, 6)),
    ]
    src = os.path.join(scratch, "encounters.parquet")
    spark.createDataFrame(rows, ENCOUNTERS).write.parquet(src)
    stays, quarantine = ingest.ingest_encounters(spark, src, os.path.join(scratch, "ingest"))
    assert [r["stay_id"] for r in stays.collect()] == [4]
    assert stays.columns == [f.name for f in ENCOUNTERS.fields]
    reasons = {r["stay_id"]: r["reason"] for r in quarantine.collect()}
    assert reasons == {1: "missing_admission", 2: "discharged_before_admission", 3: "discharge_date_before_admission"}


def test_incremental_load_commits_mark_after_rows(spark, scratch):
    src = os.path.join(scratch, "encounters.parquet")
    fx.encounters(spark).write.parquet(src)
    staged, marks = os.path.join(scratch, "staged"), os.path.join(scratch, "marks")
    first, mark = ingest.incremental_load(spark, src, staged, marks, dt.datetime(2024, 3, 30))
    expected = fx.encounters(spark).where(F.col("updated_at") > F.lit("2024-03-30 00:00:00").cast("timestamp_ntz"))
    assert sorted(r["stay_id"] for r in first.collect()) == sorted(r["stay_id"] for r in expected.collect())
    assert mark == max(r["updated_at"] for r in expected.collect())
    second, mark2 = ingest.incremental_load(spark, src, staged, marks, dt.datetime(2024, 3, 30))
    assert second.count() == 0 and mark2 == mark
    assert ingest.read_staged(spark, staged, marks).count() == first.count()


def test_run_date_with_output_is_refused(spark, scratch):
    store = TagStore(spark, scratch)
    job.run_and_write(fx.encounters(spark), fx.tags(spark), fx.T, store)
    assert store.is_done(fx.T.date())
    with pytest.raises(RunDateTaken):
        job.run_and_write(fx.encounters(spark), fx.tags(spark), fx.T, store)


def test_written_run_continues_keys_from_saved_marks(spark, scratch):
    store = TagStore(spark, scratch)
    first = job.run_and_write(fx.encounters(spark), fx.tags(spark), fx.T, store, audit_high_water=500)
    assert min(r["audit_id"] for r in first.audit.collect()) == 501
    nxt = fx.T + dt.timedelta(days=1)
    second = job.run_and_write(fx.encounters(spark), first.tags, nxt, store)
    first_ids = {r["tag_id"] for r in first.tags.collect()}
    added = {r["tag_id"] for r in second.tags.collect()} - first_ids
    assert all(i > first.tag_high_water for i in added)
    assert all(r["audit_id"] > first.audit_high_water for r in second.audit.collect())
    assert {r["run_date"] for r in store.read_audit().collect()} == {fx.T.date(), nxt.date()}


def test_backfill_equals_single_runs_and_resumes(spark, scratch):
    first_day = dt.date(2024, 3, 29)
    last_day = dt.date(2024, 3, 31)
    enc = fx.encounters(spark)
    tags = fx.tags(spark)
    expected = tags
    reports = []
    for i in range(3):
        at = dt.datetime.combine(first_day + dt.timedelta(days=i), dt.time(0, 15))
        result = nightly_run(masked_stays_as_of(enc, at), expected, at, Policy())
        expected = result.tags
        reports += [(at.date(), *tuple(r)) for r in result.report.collect()]
    store = TagStore(spark, os.path.join(scratch, "a"))
    out = job.backfill(enc, tags, first_day, last_day, store)
    bag = lambda df: sorted((r["patient_id"], r["category"] or -1) for r in df.collect())
    assert bag(out) == bag(expected)
    assert store.done_days() == [first_day, first_day + dt.timedelta(days=1), last_day]
    assert sorted(map(tuple, store.read_reports().collect())) == sorted(reports)
    again = job.backfill(enc, tags, first_day, last_day, store)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, out.collect()))


def test_masking_hides_later_admissions_and_discharges(spark):
    at = dt.datetime(2024, 3, 30, 0, 15)
    rows = {r["stay_id"]: r for r in masked_stays_as_of(fx.encounters(spark), at).collect()}
    assert all(r["admitted_at"] <= at for r in rows.values())
    assert all(r["discharged_at"] is None or r["discharged_at"] <= at for r in rows.values())


def test_pending_days_run_in_order_and_are_recorded(spark, scratch):
    from staywatch.model import RUN_HISTORY
    from staywatch.plans.resume import run_pending_days

    history = spark.createDataFrame(
        [(1, dt.datetime(2024, 3, 28, 0, 15), dt.datetime(2024, 3, 28, 0, 15), dt.datetime(2024, 3, 28, 0, 20), "ok", None),
         (2, dt.datetime(2024, 3, 29, 0, 15), dt.datetime(2024, 3, 29, 0, 15), None, "running", None)],
        RUN_HISTORY,
    )
    store = TagStore(spark, os.path.join(scratch, "runs"))
    out = os.path.join(scratch, "history")
    done = run_pending_days(fx.encounters(spark), fx.tags(spark), history, fx.T, store, out)
    assert done == [(dt.date(2024, 3, 29), "ok"), (dt.date(2024, 3, 30), "ok"), (dt.date(2024, 3, 31), "ok")]
    recorded = spark.read.parquet(out).orderBy("run_id").collect()
    assert [r["run_id"] for r in recorded] == [3, 4, 5] and {r["status"] for r in recorded} == {"ok"}
    assert store.done_days() == [dt.date(2024, 3, 29), dt.date(2024, 3, 30), dt.date(2024, 3, 31)]


def test_second_catch_up_continues_the_first(spark, scratch):
    from staywatch.model import RUN_HISTORY
    from staywatch.plans.resume import run_pending_days

    day = dt.datetime(2024, 3, 29, 0, 15)
    history = spark.createDataFrame([(7, day, day, day, "ok", None)], RUN_HISTORY)
    store, out = TagStore(spark, os.path.join(scratch, "runs")), os.path.join(scratch, "history")
    stays, tags = fx.encounters(spark), fx.tags(spark)
    assert len(run_pending_days(stays, tags, history, dt.datetime(2024, 3, 30, 0, 15), store, out)) == 1
    assert run_pending_days(stays, tags, history, fx.T, store, out) == [(dt.date(2024, 3, 31), "ok")]
    assert sorted(r["run_id"] for r in spark.read.parquet(out).collect()) == [8, 9]


def test_audit_keys_stay_unique_when_days_run_out_of_order(spark, scratch):
    store = TagStore(spark, scratch)
    for day in (28, 30, 29, 31):
        as_of = dt.datetime(2024, 3, day, 0, 15)
        job.run_and_write(masked_stays_as_of(fx.encounters(spark), as_of), fx.tags(spark), as_of, store)
    keys = [r["audit_id"] for r in store.read_audit().collect()]
    assert keys and len(set(keys)) == len(keys)


def test_backfill_refuses_a_finished_day_after_one_to_do(spark, scratch):
    store = TagStore(spark, scratch)
    job.run_and_write(fx.encounters(spark), fx.tags(spark), fx.T, store)
    with pytest.raises(RunDateTaken):
        job.backfill(fx.encounters(spark), fx.tags(spark), dt.date(2024, 3, 30), dt.date(2024, 3, 31), store)
    assert store.done_days() == [fx.T.date()]


def test_interrupted_attempt_is_ignored_and_its_day_can_run_again(spark, scratch):
    store = TagStore(spark, scratch)
    fx.tags(spark).limit(1).write.parquet(store.attempt_dir("tags", fx.T.date(), "stopped"))
    fx.tags(spark).limit(1).write.parquet(store.attempt_dir("audit", fx.T.date(), "stopped"))
    assert not store.is_done(fx.T.date())
    result = job.run_and_write(fx.encounters(spark), fx.tags(spark), fx.T, store)
    plain = nightly_run(fx.encounters(spark), fx.tags(spark), fx.T, Policy())
    assert result.tags.count() == plain.tags.count() and store.read_audit().count() == plain.audit.count()


def test_command_line_nights_carry_tags_forward(spark, scratch):
    from staywatch.__main__ import main

    folder, out = os.path.join(scratch, "in"), os.path.join(scratch, "store")
    fx.encounters(spark).write.parquet(os.path.join(folder, "encounters.parquet"))
    fx.tags(spark).write.parquet(os.path.join(folder, "patient_tags.parquet"))
    for night in ("2024-03-31 00:15:00", "2024-04-01 00:15:00"):
        assert main(["nightly", "--input", folder, "--output", out, "--as-of", night]) == 0
    store = TagStore(spark, out)
    second = nightly_run(fx.encounters(spark), store.read_tags(dt.date(2024, 3, 31)), dt.datetime(2024, 4, 1, 0, 15), Policy())
    kind = lambda tags: sorted((r["patient_id"], r["category"] or 0) for r in tags.collect())
    assert kind(store.read_tags(dt.date(2024, 4, 1))) == kind(second.tags)
    assert store.read_audit(dt.date(2024, 4, 1)).count() == second.audit.count()


def test_ingest_writes_few_files_per_day(spark, scratch):
    stays = spark.range(4000).select(
        F.col("id").alias("stay_id"), (F.col("id") % 50).alias("patient_id"), F.lit("I").alias("stay_type"),
        F.lit("2024-03-01 00:00:00").cast("timestamp_ntz").alias("admitted_at"),
        F.date_add(F.lit("2024-03-02").cast("date"), (F.col("id") % 20).cast("int")).alias("discharge_date"),
    )
    closed = stays.withColumn("discharged_at", F.col("discharge_date").cast("timestamp_ntz")).withColumn("updated_at", F.col("discharged_at"))
    closed.repartition(16).write.parquet(os.path.join(scratch, "extract"))
    ingest.ingest_encounters(spark, os.path.join(scratch, "extract"), os.path.join(scratch, "out"))
    files = [name for _, _, names in os.walk(os.path.join(scratch, "out")) for name in names if name.endswith(".parquet")]
    assert 20 <= len(files) <= 40


def test_pending_days_stop_at_first_failure(spark, scratch, monkeypatch):
    from staywatch.model import RUN_HISTORY
    from staywatch.plans.resume import run_pending_days

    history = spark.createDataFrame(
        [(7, dt.datetime(2024, 3, 29, 0, 15), dt.datetime(2024, 3, 29, 0, 15), dt.datetime(2024, 3, 29, 0, 20), "ok", None)],
        RUN_HISTORY,
    )
    store = TagStore(spark, os.path.join(scratch, "runs"))

    def fail(*args):
        raise RuntimeError("no disk left")

    monkeypatch.setattr("staywatch.plans.resume.run_and_write", fail)
    out = os.path.join(scratch, "history")
    done = run_pending_days(fx.encounters(spark), fx.tags(spark), history, fx.T, store, out)
    assert done == [(dt.date(2024, 3, 30), "failed")]
    [row] = spark.read.parquet(out).collect()
    assert row["run_id"] == 8 and row["status"] == "failed" and "no disk left" in row["message"]


def test_command_line_nightly_run(spark, scratch):
    from staywatch.__main__ import main

    folder = os.path.join(scratch, "in")
    fx.encounters(spark).write.parquet(os.path.join(folder, "encounters.parquet"))
    fx.tags(spark).write.parquet(os.path.join(folder, "patient_tags.parquet"))
    out = os.path.join(scratch, "store")
    assert main(["nightly", "--input", folder, "--output", out, "--as-of", "2024-03-31 00:15:00"]) == 0
    assert TagStore(spark, out).is_done(fx.T.date())


def test_tag_log_is_written_once_with_quarantine(spark, scratch):
    from staywatch.model import TAG_LOG
    from staywatch.operators.taglog import write_clean_tag_log

    # made-up log rows, including unreadable events
    rows = [
        (1, 46, dt.datetime(2024, 1, 1, 0, 15), "svc", " inc", 5),
        (2, 46, dt.datetime(2024, 1, 2, 0, 15), "svc", "EXC", 5),
        (3, None, dt.datetime(2024, 1, 2, 0, 15), "svc", None, 6),
        (4, 12, dt.datetime(2024, 1, 3, 9, 0), "u123", "???", 7),
    ]
    clean, quarantine = write_clean_tag_log(spark.createDataFrame(rows, TAG_LOG), os.path.join(scratch, "log"))
    assert sorted((r["audit_id"], r["event"], r["run_date"]) for r in clean.collect()) == [
        (1, "INC", dt.date(2024, 1, 1)), (2, "EXC", dt.date(2024, 1, 2))]
    assert sorted((r["audit_id"], r["event"]) for r in quarantine.collect()) == [(3, None), (4, "???")]


def test_ingested_stays_prune_discharge_history(spark, scratch):
    from staywatch.functions import is_open, left_yesterday

    src = os.path.join(scratch, "encounters.parquet")
    fx.encounters(spark).write.parquet(src)
    stays, _ = ingest.ingest_encounters(spark, src, os.path.join(scratch, "ingest"))
    assert sorted(map(tuple, stays.collect())) == sorted(map(tuple, fx.encounters(spark).collect()))
    current = stays.where(is_open() | left_yesterday(fx.T))
    jvm = spark.sparkContext._jvm
    plan = jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(current._jdf.queryExecution(), "formatted")
    assert "PartitionFilters: [(isnull(discharge_date" in plan
    assert current.count() == fx.encounters(spark).where(is_open() | left_yesterday(fx.T)).count()


def test_empty_store_has_no_reports(spark, scratch):
    reports = TagStore(spark, os.path.join(scratch, "empty")).read_reports()
    assert reports.count() == 0 and reports.columns[0] == "run_date"
