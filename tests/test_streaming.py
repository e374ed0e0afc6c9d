"""Change-feed streams on invented feeds split into files, with restarts."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from staywatch import jobs
from staywatch.model import ENCOUNTER_CHANGES, ENCOUNTERS
from staywatch.operators.changes import merge_changes
from staywatch.streaming.changes import FeedSource, VersionedEncounters, dedupe_change_stream, merge_change_stream
from tests import fixtures as fx

C = dt.datetime(2024, 3, 31, 1, 0)


def feed_rows():
    late = dt.datetime(2024, 4, 2)
    return [
        (1, 101, 1, "update", C, C, "I", fx.days_before(5), dt.date(2024, 3, 31), C),
        (2, 101, 1, "update", C, C, "I", fx.days_before(5), None, None),
        (3, 500, 9, "insert", C, C, "I", C, None, None),
        (4, 102, 2, "delete", C + dt.timedelta(hours=1), late, None, None, None, None),
        (5, 500, 9, "update", C - dt.timedelta(hours=5), late, "I", C, dt.date(2024, 3, 31), C),
    ]


def write_feed(spark, folder, batches):
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, ENCOUNTER_CHANGES).coalesce(1).write.parquet(os.path.join(folder, f"part{i:03d}.parquet"))


def test_dedupe_survives_restart(spark, scratch):
    feed = os.path.join(scratch, "feed")
    rows = feed_rows()
    write_feed(spark, feed, [rows[:3], rows[:2]])
    source = FeedSource(feed, "*.parquet", recursive=True)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    assert dedupe_change_stream(spark, source, out, ckpt).count() == 3
    # later files repeat records already passed on; the restarted stream drops them
    spark.createDataFrame(rows[2:], ENCOUNTER_CHANGES).coalesce(1).write.parquet(os.path.join(feed, "part900.parquet"))
    got = dedupe_change_stream(spark, source, out, ckpt)
    assert sorted(r["change_id"] for r in got.collect()) == [1, 2, 3, 4, 5]


def test_stream_merge_equals_batch_merge_across_restarts(spark, scratch):
    feed = os.path.join(scratch, "feed")
    rows = feed_rows()
    enc = fx.encounters(spark, [1, 2, 3])
    write_feed(spark, feed, [rows[:2], rows[1:3]])
    source = FeedSource(feed, "*.parquet", recursive=True)
    root, ckpt = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    merge_change_stream(spark, enc, source, root, ckpt)
    spark.createDataFrame(rows[3:], ENCOUNTER_CHANGES).coalesce(1).write.parquet(os.path.join(feed, "part900.parquet"))
    table = merge_change_stream(spark, enc, source, root, ckpt)
    expected = merge_changes(enc, spark.createDataFrame(rows, ENCOUNTER_CHANGES))
    assert sorted(map(tuple, table.current().collect())) == sorted(map(tuple, expected.collect()))
    assert table.latest().number == 3
    assert VersionedEncounters.clock(table.latest()) == C + dt.timedelta(hours=1)


def test_replayed_batch_is_not_applied_twice(spark, scratch):
    enc = fx.encounters(spark, [1])
    table = VersionedEncounters(spark, os.path.join(scratch, "t"))
    table.initialise(enc)
    batch = spark.createDataFrame(feed_rows()[:1], ENCOUNTER_CHANGES)
    assert table.apply_batch(batch, 0) is not None
    assert table.apply_batch(batch, 0) is None
    [row] = table.current().where(F.col("stay_id") == 101).collect()
    assert row["discharge_date"] == dt.date(2024, 3, 31)


def test_alerts_are_emitted_once_across_batches(spark, scratch):
    from staywatch.streaming.changes import AlertLog, threshold_alerts

    enc = fx.encounters(spark, [3, 4, 6])
    log = AlertLog(spark, os.path.join(scratch, "alerts"))
    early = threshold_alerts(enc, fx.T - dt.timedelta(days=5))
    log.emit(1, early)
    log.emit(1, early)
    later = threshold_alerts(enc, fx.T)
    log.emit(2, later)
    emitted = log.emitted().collect()
    keys = [(r["stay_id"], r["tier"]) for r in emitted]
    assert len(keys) == len(set(keys))
    assert set(keys) == {(r["stay_id"], r["tier"]) for r in later.collect()}
    assert {r["emitted_version"] for r in emitted} == {1, 2}


def test_alerts_look_at_each_stay_once(spark):
    from staywatch.streaming.changes import threshold_alerts

    admitted, nothing = fx.days_before(40), (None, None, fx.T)
    left = lambda days: (None, fx.days_before(days), fx.T)
    rows = [
        (1, None, "I", admitted, *nothing),
        (1, None, "I", admitted, *nothing),
        (2, 2, "I", None, *nothing),
        (3, 3, None, admitted, *nothing),
        (4, 4, "I", admitted, *left(20)),
        (5, 5, "I", admitted, fx.days_before(20).date(), None, fx.T),
        (6, 6, "I", admitted, *left(30)),
    ]
    seen = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(stay_type):
        seen.add(1)
        return stay_type

    encounters = spark.createDataFrame(rows, ENCOUNTERS).withColumn("stay_type", counted("stay_type"))
    alerts = sorted((row["stay_id"], row["tier"]) for row in threshold_alerts(encounters, fx.T).collect())
    assert alerts == [(1, 46), (1, 46), (1, 47), (1, 47), (4, 46), (5, 46)]
    assert 0 < seen.value <= len(rows)


def test_alerts_of_a_version_are_worked_out_once(spark, data_dir, monkeypatch):
    worked_out, alerts = [], jobs.threshold_alerts
    monkeypatch.setattr(jobs, "threshold_alerts", lambda *given: worked_out.append(given) or alerts(*given))
    assert jobs.stream_threshold_alerts(spark, os.path.join(data_dir, "sf0.001")).count() > 0
    assert len(worked_out) == 1


def test_snapshot_is_referenced_not_copied(spark, scratch):
    snapshot = os.path.join(scratch, "encounters.parquet")
    fx.encounters(spark, [1, 2]).write.parquet(snapshot)
    table = VersionedEncounters(spark, os.path.join(scratch, "t"))
    table.initialise(snapshot)
    assert not os.path.exists(os.path.join(scratch, "t", "data"))
    assert sorted(map(tuple, table.current().collect())) == sorted(map(tuple, fx.encounters(spark, [1, 2]).collect()))
    table.apply_batch(spark.createDataFrame(feed_rows()[:1], ENCOUNTER_CHANGES), 0)
    assert table.latest().number == 1


def test_follow_up_fails_once_and_the_restart_completes_it(spark, scratch):
    import pytest

    from staywatch.streaming.changes import open_stay_counts
    from staywatch.streaming.versions import CommittedVersions

    feed = os.path.join(scratch, "feed")
    rows = feed_rows()
    write_feed(spark, feed, [rows[:2], rows[2:]])
    source = FeedSource(feed, "*.parquet", recursive=True)
    root, ckpt = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    counts = CommittedVersions(spark, os.path.join(scratch, "counts"))
    calls = []

    def follow_up(table, version):
        calls.append(version.number)
        if len(calls) == 1:
            raise RuntimeError("made-up failure for the test")
        counts.commit(version.number, open_stay_counts(table.rows(version)))

    enc = fx.encounters(spark, [1, 2, 3])
    with pytest.raises(Exception):
        merge_change_stream(spark, enc, source, root, ckpt, follow_up)
    table = merge_change_stream(spark, enc, source, root, ckpt, follow_up)
    assert calls[:2] == [1, 1]
    assert counts.numbers() == [1, 2] and table.latest().number == 2
    expected = open_stay_counts(merge_changes(enc, spark.createDataFrame(rows, ENCOUNTER_CHANGES)))
    assert sorted(map(tuple, counts.read().collect())) == sorted(map(tuple, expected.collect()))


def test_feed_stored_as_a_folder_gives_the_same_as_one_file(spark, scratch, data_dir):
    source = os.path.join(data_dir, "sf0.001")
    folder = os.path.join(scratch, "tables")
    for name in ("encounters", "encounter_changes", "patient_tags"):
        table = spark.read.parquet(os.path.join(source, f"{name}.parquet"))
        table.repartition(3).write.parquet(os.path.join(folder, f"{name}.parquet"))
    for run in (
        jobs.stream_change_dedup,
        jobs.encounter_change_stream_merge,
        jobs.stream_open_stay_counts,
        jobs.stream_threshold_alerts,
        jobs.stream_census,
    ):
        one, many = (sorted(map(str, run(spark, path).collect())) for path in (source, folder))
        assert one and one == many


def test_missing_feed_is_an_error(spark, scratch):
    with pytest.raises(Exception, match="does not exist"):
        jobs.stream_change_dedup(spark, scratch)


def test_small_batches_write_small_deltas_until_the_next_full_copy(spark, scratch, monkeypatch):
    monkeypatch.setattr("staywatch.streaming.changes.DELTAS_PER_COPY", 2)
    stays = fx.encounters(spark)
    table = VersionedEncounters(spark, os.path.join(scratch, "t"))
    table.initialise(stays)
    changes = feed_rows()
    for number in range(4):
        table.apply_batch(spark.createDataFrame(changes[number : number + 1], ENCOUNTER_CHANGES), number)
        expected = merge_changes(stays, spark.createDataFrame(changes[: number + 1], ENCOUNTER_CHANGES))
        assert sorted(map(str, table.current().collect())) == sorted(map(str, expected.collect()))
    written = [table.versions.read(table.versions.get(number)).count() for number in range(1, 5)]
    assert written[0] == written[1] == written[3] == 1 and written[2] >= stays.count()


def test_many_changes_are_merged_in_one_pass_over_the_table(spark, monkeypatch):
    at, nothing = dt.datetime(2024, 3, 1), (None, None)
    rows = [(1, 1, "I", at, *nothing, at), (2, None, None, None, *nothing, at), (3, 3, "I", at, *nothing, fx.T), (4, 4, "I", at, *nothing, at)]
    change = lambda number, stay, op="update", changed=C: (number, stay, stay, op, changed, changed, "I", None, *nothing)
    changes = [change(1, 1), change(1, 1), change(2, 2, "delete"), change(3, 3), change(4, 5), change(5, 6, "delete"), change(6, None), change(7, 7, None), change(8, 8, changed=None)]
    feed = spark.createDataFrame(changes, ENCOUNTER_CHANGES)
    read = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def counted(stay_id):
        read.add(1)
        return stay_id

    encounters = spark.createDataFrame(rows, ENCOUNTERS)
    few = sorted(map(str, merge_changes(encounters, feed).collect()))
    monkeypatch.setattr("staywatch.operators.changes.FEW_VERSIONS", 0)
    many = merge_changes(encounters.withColumn("stay_id", counted("stay_id")), feed)
    assert sorted(map(str, many.collect())) == few and len(few) == 6
    assert read.value == len(rows)


def test_counts_follow_the_stays_of_each_batch(spark, scratch, monkeypatch):
    from staywatch.streaming.changes import OpenStayCounts, open_stay_counts

    monkeypatch.setattr("staywatch.streaming.changes.DELTAS_PER_COPY", 3)
    table = VersionedEncounters(spark, os.path.join(scratch, "t"))
    table.initialise(fx.encounters(spark))
    counts, changes = OpenStayCounts(spark, os.path.join(scratch, "c")), feed_rows()
    counts.follow(table, table.latest())
    for number in range(5):
        version = table.apply_batch(spark.createDataFrame(changes[number : number + 1], ENCOUNTER_CHANGES), number)
        for _ in range(2):  # a replayed version changes nothing
            counts.follow(table, version)
        if table.versions.is_delta(version):
            assert counts.versions.read().count() <= 2
        assert sorted(map(tuple, counts.read().collect())) == sorted(map(tuple, open_stay_counts(table.current()).collect()))


def test_reports_of_an_empty_feed(spark, scratch, data_dir):
    source = os.path.join(data_dir, "sf0.001")
    for name in ("encounters", "encounter_changes", "patient_tags"):
        table = spark.read.parquet(os.path.join(source, f"{name}.parquet"))
        (table.limit(0) if name == "encounter_changes" else table).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    opened = spark.read.parquet(os.path.join(source, "encounters.parquet")).where("stay_type = 'I' and discharge_date is null")
    assert jobs.stream_open_stay_counts(spark, scratch).count() == opened.select("patient_id").distinct().count()
    assert jobs.stream_threshold_alerts(spark, scratch).count() == jobs.stream_census(spark, scratch).count() == 0
