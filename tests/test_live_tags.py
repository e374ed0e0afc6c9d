"""Live tags on an invented feed: in any order, in any batches, and after a restart."""

import datetime as dt
import os
from collections import Counter

import pytest

from staywatch import jobs
from staywatch.model import ENCOUNTER_CHANGES, TAGS
from staywatch.sources import tables
from staywatch.streaming.changes import FeedSource, merge_change_stream
from staywatch.streaming.live_tags import LiveTags
from tests import fixtures as fx

C = dt.datetime(2024, 3, 31, 1, 0)
DAY = dt.timedelta(days=1)


def change(number, stay, patient, at, admitted=None, left=None, op="update"):
    kind = None if op == "delete" else "I"
    return (number, stay, patient, op, at, at, kind, admitted, left and left.date(), left)


#: Patient 1 turns long-stay by time alone, 2 leaves, 3 is deleted, 50 comes in with a long stay.
FEED = [
    change(1, 102, 2, C, fx.days_before(16), C),
    change(2, 103, 3, C, op="delete"),
    change(3, 900, 50, C + DAY, fx.days_before(35), op="insert"),
    change(4, 901, 51, C + 26 * DAY, C + 26 * DAY, op="insert"),
]
BEFORE = [(1, 1, 12), (2, 2, 46), (3, 3, 46), (4, 3, 46), (5, 50, 46), (6, 60, 47), (7, 61, None)]
AFTER = Counter([(1, 12), (1, 47), (50, 47), (61, None)])


def batches_of(spark, folder, batches, name):
    for i, rows in enumerate(batches):
        path = os.path.join(folder, f"{name}{i:03d}.parquet")
        spark.createDataFrame(rows, ENCOUNTER_CHANGES).coalesce(1).write.parquet(path)


@pytest.mark.parametrize("batches", [[FEED], [FEED[:2], FEED[2:]], [FEED[3:], FEED[:1] + FEED[2:3], FEED[1:2]]])
def test_tags_do_not_depend_on_batches(spark, scratch, batches):
    feed, tags = os.path.join(scratch, "feed"), spark.createDataFrame(BEFORE, TAGS)
    source, stays = FeedSource(feed, recursive=True), fx.encounters(spark, [1, 2, 3])

    def run():
        live = LiveTags(spark, f"{scratch}/tags", tags)
        table = merge_change_stream(spark, stays, source, f"{scratch}/stays", f"{scratch}/checkpoint", live.follow)
        live.follow(table, table.latest())
        return live

    batches_of(spark, feed, batches[:1], "first")
    run()
    if batches[1:]:
        batches_of(spark, feed, batches[1:], "second")
    live = run()
    rows = live.tags().collect()
    assert Counter((row["patient_id"], row["category"]) for row in rows) == AFTER
    assert len({row["tag_id"] for row in rows}) == len(rows)

    net = Counter((patient, category) for _, patient, category in BEFORE)
    for event in live.events().collect():
        net[event["patient_id"], event["category"]] += 1 if event["event"] == "INC" else -1
    assert +net == AFTER, "every change has one event"


def test_without_changes_the_tags_stay(spark, scratch):
    os.makedirs(f"{scratch}/feed")
    batches_of(spark, f"{scratch}/feed", [[]], "empty")
    live = LiveTags(spark, f"{scratch}/tags", spark.createDataFrame(BEFORE, TAGS))
    source = FeedSource(f"{scratch}/feed", recursive=True)
    merge_change_stream(spark, fx.encounters(spark, [1]), source, f"{scratch}/stays", f"{scratch}/checkpoint", live.follow)
    assert sorted(row["tag_id"] for row in live.tags().collect()) == [row[0] for row in BEFORE]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tags_of_the_whole_feed(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    stays, tags = {}, tables.read_tags(spark, path).collect()
    changes = tables.read_encounter_changes(spark, path).collect()
    for row in tables.read_encounters(spark, path).collect():
        stays[row["stay_id"]] = ((row["updated_at"], -1), row)
    for row in changes:
        version = (row["changed_at"], row["change_id"])
        if row["stay_id"] not in stays or stays[row["stay_id"]][0] < version:
            stays[row["stay_id"]] = (version, row)
    clock, age = max(row["changed_at"] for row in changes), {}
    for _, row in stays.values():
        if row["stay_type"] == "I" and row["discharge_date"] is None and row["admitted_at"] is not None:
            age[row["patient_id"]] = max(age.get(row["patient_id"], 0), (clock - row["admitted_at"]) / DAY)
    expected = Counter((row["patient_id"], row["category"]) for row in tags if row["category"] not in (46, 47))
    expected.update((patient, 47 if days >= 29.5 else 46) for patient, days in age.items() if days >= 14.5)
    got = jobs.live_tagging(spark, path).collect()
    assert Counter((row["patient_id"], row["category"]) for row in got) == expected
    assert len({row["tag_id"] for row in got}) == len(got)
