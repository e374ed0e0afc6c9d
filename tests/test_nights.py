"""Nights in a row equal a plain replay of what was known each night."""

import datetime as dt
import os
import threading
from collections import Counter

import pytest
from pyspark.sql import functions as F

from staywatch import jobs, model
from staywatch.model import Policy
from staywatch.plans import comparison, nights
from staywatch.plans.job import days_between, stays_from
from staywatch.plans.store import RunDateTaken, TagStore
from staywatch.sources import tables
from tests.test_run_random import simulate

FIRST, LAST = dt.date(2024, 7, 1), dt.date(2024, 7, 8)


def known_at(encounters, changes, instant):
    """The encounters merged with every change received by the instant."""
    newest = {e["stay_id"]: ((e["updated_at"], -1), e) for e in encounters}
    for change in changes:
        version = (change["changed_at"], change["change_id"])
        if change["received_at"] <= instant and version > newest.get(change["stay_id"], ((dt.datetime.min, -1),))[0]:
            newest[change["stay_id"]] = (version, change)
    for (_, number), row in newest.values():
        if number < 0 or row["op"] != "delete":
            yield row


def replay(encounters, changes, tags, days):
    for day in days:
        instant = dt.datetime.combine(day, dt.time(0, 15))
        stays = [
            (s["patient_id"], s["stay_type"], s["admitted_at"] and int((instant - s["admitted_at"]).total_seconds()), s["discharge_date"])
            for s in known_at(encounters, changes, instant)
        ]
        tags, _ = simulate(stays, list(tags.elements()), True, day - dt.timedelta(days=1))
    return tags


def inputs(spark, data_dir, name="sf0.001"):
    folder = os.path.join(data_dir, name)
    return tables.read_encounters(spark, folder), tables.read_encounter_changes(spark, folder), tables.read_tags(spark, folder)


def bag(tags):
    return Counter((tag["patient_id"], tag["category"]) for tag in tags.collect())


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_all_nights_equal_a_plain_replay(spark, data_dir, name):
    encounters, changes, tags = inputs(spark, data_dir, name)
    result = jobs.consecutive_nightly_runs(spark, os.path.join(data_dir, name))
    days = [FIRST + dt.timedelta(days=i) for i in range(8)]
    assert bag(result) == replay(encounters.collect(), changes.collect(), bag(tags), days) != bag(tags)
    ids = [row["tag_id"] for row in result.collect()]
    assert len(ids) == len(set(ids))


def test_stopped_nights_go_on_and_copies_change_nothing(spark, data_dir, scratch, monkeypatch):
    encounters, changes, tags = inputs(spark, data_dir)
    monkeypatch.setattr(nights, "NIGHTS_PER_COPY", 2)
    store = TagStore(spark, f"{scratch}/store")
    nights.run_nights(encounters, changes, tags, FIRST, FIRST, store)

    def stop(*args, **kwargs):
        raise KeyboardInterrupt

    with monkeypatch.context() as broken, pytest.raises(KeyboardInterrupt):
        broken.setattr(nights, "run_and_write", stop)  # the changes are taken in, but no report follows
        nights.run_nights(encounters, changes, tags, FIRST, FIRST + dt.timedelta(days=1), store)
    last = FIRST + dt.timedelta(days=3)
    result = nights.run_nights(encounters, changes, tags, FIRST, last, store)
    days = [FIRST + dt.timedelta(days=i) for i in range(4)]
    assert bag(result) == replay(encounters.collect(), changes.collect(), bag(tags), days)
    assert len(store.finished_folders("encounters")) == 2
    ids = [row["audit_id"] for row in store.read_audit().collect()]
    assert sorted(ids) == list(range(1, len(ids) + 1))
    for day in (last, FIRST - dt.timedelta(days=1)):
        with pytest.raises(RunDateTaken):
            nights.run_night(encounters, changes, tags, dt.datetime.combine(day, dt.time(0, 15)), store)


def test_more_nights_do_not_read_the_encounters_again(spark, data_dir, scratch):
    encounters, changes, tags = inputs(spark, data_dir)
    read = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def counted(stay_id):
        read.add(1)
        return stay_id

    watched = encounters.withColumn("stay_id", counted("stay_id"))
    nights.run_nights(watched, changes, tags, FIRST, FIRST + dt.timedelta(days=2), TagStore(spark, f"{scratch}/store"))
    assert 0 < read.value <= encounters.count()


def test_the_feed_is_read_once_for_all_nights(spark, scratch):
    days = [FIRST + dt.timedelta(days=i) for i in range(4)]
    at, old, nothing = dt.datetime(2024, 6, 1), dt.datetime(2024, 5, 1), (None, None)
    encounters = spark.createDataFrame([(1, 1, "I", old, *nothing, old), (2, 2, "I", old, *nothing, old)], model.ENCOUNTERS)
    night = lambda day: dt.datetime.combine(day, dt.time())
    rows = [
        (1, 1, 1, "update", at, night(days[0]), "I", None, *nothing),
        (2, 3, 3, "insert", at, night(days[2]), "I", old, *nothing),
        (2, 3, 3, "insert", at, night(days[2]), "I", old, *nothing),
        (3, 3, 3, "update", at, night(days[2]), None, old, *nothing),
        (4, 3, 3, "update", at, night(days[3]), "I", old, *nothing),
        (5, 2, 2, "delete", at, night(days[3]), None, None, *nothing),
    ]
    read = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def counted(stay_id):
        read.add(1)
        return stay_id

    changes = spark.createDataFrame(rows, model.ENCOUNTER_CHANGES).withColumn("stay_id", counted("stay_id"))
    store = TagStore(spark, f"{scratch}/store")
    nights.run_nights(encounters, changes, spark.createDataFrame([], model.TAGS), days[0], days[-1], store)
    assert read.value == len(rows)
    tagged = [sorted(row["patient_id"] for row in store.read_tags(day).collect()) for day in days]
    assert tagged == [[2], [2], [2], [2, 3]]
    taken = [spark.read.parquet(folder).count() for folder in store.finished_folders("changes").values()]
    assert taken == [1, 0, 1, 2]


def test_a_change_counts_from_the_first_run_after_its_receipt(spark, scratch):
    first, second = (dt.datetime(2024, 7, day, 0, 15) for day in (1, 2))
    admitted = dt.datetime(2024, 5, 1)
    stay = lambda number: (number, number, "I", admitted, None, None)
    encounters = spark.createDataFrame([(*stay(1), dt.datetime(2024, 6, 1))], model.ENCOUNTERS)
    change = lambda number, received: (number, number, number, "insert", admitted, received, "I", admitted, None, None)
    late = first + dt.timedelta(microseconds=1)
    changes = spark.createDataFrame([change(2, first), change(3, late), change(4, second)], model.ENCOUNTER_CHANGES)
    store = TagStore(spark, f"{scratch}/store")
    nights.run_nights(encounters, changes, spark.createDataFrame([], model.TAGS), first.date(), second.date(), store)
    tagged = [sorted(row["patient_id"] for row in store.read_tags(at.date()).collect()) for at in (first, second)]
    assert tagged == [[1, 2], [1, 2, 3, 4]]


def test_replays_of_two_rules_run_side_by_side(spark, scratch, monkeypatch):
    both = threading.Barrier(2, timeout=30)

    def meet(encounters, tags, first_day, last_day, store, policy):
        both.wait()
        for day in days_between(first_day, last_day):
            tags.write.parquet(store.attempt_dir("tags", day, "one"))
            tags.write.parquet(store.attempt_dir("reports", day, "one"))

    monkeypatch.setattr(comparison, "backfill", meet)
    tags = spark.createDataFrame([(1, 1, 46)], model.TAGS)
    rules = [(Policy(), TagStore(spark, f"{scratch}/{name}")) for name in ("present", "corrected")]
    assert comparison.compare_rules(spark.createDataFrame([], model.ENCOUNTERS), tags, FIRST, FIRST, *rules).count() == 0


def test_first_admissions_are_kept_where_a_run_can_ask_for_them(spark):
    admitted, left = dt.datetime(2024, 1, 1), dt.date(2024, 1, 9)
    over = lambda number, patient: (number, patient, "I", admitted, left, None, admitted)
    rows = [over(1, 1), over(2, 2), over(3, 3), over(4, 4), (5, 3, "I", dt.datetime(2024, 6, 1), None, None, admitted)]
    tags = spark.createDataFrame([(1, 1, 46), (2, 2, 47)], model.TAGS)
    encounters = spark.createDataFrame(rows, model.ENCOUNTERS)
    current, earlier = stays_from(encounters, tags, dt.datetime(2024, 7, 1, 0, 15), Policy())
    assert [row["stay_id"] for row in current.collect()] == [5]
    assert sorted((row["patient_id"], row["admitted_at"]) for row in earlier.collect()) == [(1, admitted), (3, admitted)]
