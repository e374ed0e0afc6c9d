"""Episodes, version history, repair, forecast and the comparison with the log on small tables."""

import datetime as dt
import os
import random
from collections import Counter

import pytest

from staywatch import jobs
from staywatch.model import ENCOUNTERS, TAG_LOG, Policy
from staywatch.operators import episodes, taglog
from staywatch.operators.changes import encounters_at, merge_changes, version_history
from staywatch.operators.repair import managed_tag_repair
from staywatch.plans.repair import repair_tags, repaired
from staywatch.sources import tables

T = dt.datetime(2024, 7, 1, 0, 15)
HOUR = dt.timedelta(hours=1)


def stay(number, patient, admitted, left=None):
    return (number, patient, "I", admitted, left and left.date(), left, T)


def joined(stays):
    """All stays of one patient linked with every other that the rule joins."""
    stays = [(a, None if e is None or e > T else max(a, e)) for a, e in stays if a <= T]
    groups = [{i} for i in range(len(stays))]
    for i, (a, e) in enumerate(stays):
        for j, (b, _) in enumerate(stays):
            if a <= b and (e is None or b <= e + 24 * HOUR):
                both = next(g for g in groups if i in g) | next(g for g in groups if j in g)
                groups = [g for g in groups if not g & both] + [both]
    for group in groups:
        ends = [stays[i][1] for i in group]
        yield min(stays[i][0] for i in group), None if None in ends else max(ends), len(group)


def test_episodes_equal_all_pairs(spark):
    rng, rows = random.Random(3), []
    for patient in range(60):
        for _ in range(rng.randint(1, 12)):
            admitted = T - rng.randint(-5, 900) * HOUR
            left = rng.choice([None, admitted + rng.randint(-5, 90) * HOUR, admitted + rng.randint(0, 30) * HOUR])
            rows.append(stay(len(rows), patient, admitted, left))
    got = episodes.inpatient_episodes(spark.createDataFrame(rows, ENCOUNTERS), T).collect()
    expected = Counter()
    for patient in range(60):
        own = [(row[3], row[5]) for row in rows if row[1] == patient]
        expected.update((patient, *episode) for episode in joined(own))
    assert Counter(tuple(row)[:4] for row in got) == expected and len(got) > 100


def test_chances_of_a_long_stay_by_hand(spark):
    day = dt.timedelta(days=1)
    rows = [stay(i, i, T - 50 * day, T - 50 * day + left * day) for i, left in enumerate([3, 3, 20, 35])]
    rows += [stay(10, 10, T - 10 * day), stay(11, 11, T - 25 * day), stay(12, 12, T - 40 * day)]
    got = {row["day"]: tuple(row)[1:] for row in episodes.long_stay_forecast(spark.createDataFrame(rows, ENCOUNTERS), T, Policy()).collect()}
    assert len(got) == 31 and sum(due for due, _ in got.values()) == 2
    # Of the four stays that lasted 20 days or longer one ended then; none ended from 21 to 29.
    assert got[dt.date(2024, 7, 20)] == (1, pytest.approx(3 / 4)) and got[dt.date(2024, 7, 5)] == (1, pytest.approx(1.0))


def test_history_shows_every_past_state(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    encounters, changes = tables.read_encounters(spark, folder), tables.read_encounter_changes(spark, folder)
    history = version_history(encounters, changes).persist()
    rows = lambda df: Counter(map(tuple, df.select(*ENCOUNTERS.names).collect()))
    assert rows(encounters_at(history, "2099-01-01 00:00:00")) == rows(merge_changes(encounters, changes))
    past = "2024-07-03 12:00:00"
    known = merge_changes(encounters.where(f"updated_at <= timestamp_ntz'{past}'"), changes.where(f"changed_at <= timestamp_ntz'{past}'"))
    assert rows(encounters_at(history, past)) == rows(known)
    assert rows(version_history(encounters, changes.limit(0)).withColumnRenamed("valid_from", "updated_at")) == rows(encounters)


def test_a_repair_leaves_nothing_to_repair(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "odd")
    encounters, tags = tables.read_encounters(spark, folder), tables.read_tags(spark, folder)
    changes = repair_tags(encounters, tags, T, f"{scratch}/repair", audit_high_water=7)
    assert {row["reason"] for row in changes.collect()} == {"not_due", "wrong_tier", "duplicate", "missing"}
    after, audit = repaired(spark, f"{scratch}/repair", "tags"), repaired(spark, f"{scratch}/repair", "audit")
    stays = encounters.where("stay_type = 'I'")
    assert managed_tag_repair(stays, after, T, Policy()).count() == 0
    assert sorted(row["audit_id"] for row in audit.collect()) == list(range(8, 8 + changes.count()))
    others = lambda df: sorted(map(str, df.where("category is null or category not in (46, 47)").collect()))
    assert others(after) == others(tags)
    assert repair_tags(encounters, tags.limit(0), T, f"{scratch}/repair").count() == changes.count()


def test_a_planted_disagreement_is_found(spark, data_dir):
    at = dt.datetime(2024, 6, 25, 0, 15)
    log = [(1, 46, at, "x", " inc", 5), (2, 46, at, "x", "INC", 5), (3, 47, at, "x", "EXC", 6), (4, None, at, "x", "INC", 5), (5, 46, None, "x", "INC", 5)]
    log += [(6, 46, at, "x", "read", 5), (7, 46, dt.datetime(2024, 7, 1), "x", "INC", 9)]
    log = spark.createDataFrame(log, TAG_LOG)
    audit = spark.createDataFrame([(46, at, "INC", 5), (47, at, "EXC", 6), (12, at, "EXC", 6)], "category int, occurred_at timestamp_ntz, event string, patient_id long")
    found = taglog.event_differences(audit, log, dt.date(2024, 6, 24), dt.date(2024, 6, 30)).collect()
    assert set(map(tuple, found)) == {(at.date(), 5, 46, "INC", 1, 2), (at.date(), 6, 12, "EXC", 1, 0)}


def test_comparison_equals_backfill_and_log(spark, data_dir):
    from tests.test_backfill_replay import stays_at
    from tests.test_run_random import simulate

    folder = os.path.join(data_dir, "sf0.001")
    encounters, log = tables.read_encounters(spark, folder).collect(), tables.read_tag_log(spark, folder).collect()
    log = [(r["occurred_at"], r["patient_id"], r["category"], (r["event"] or "").strip(" ").upper()) for r in log if r["category"] is not None]
    log = [row for row in log if row[3] in ("INC", "EXC")]
    net = Counter()
    for at, patient, category, event in log:
        if at is not None and at < dt.datetime(2024, 6, 24):
            net[patient, category] += 1 if event == "INC" else -1
    tags, replayed, day = +net, Counter(), dt.date(2024, 6, 24)
    while day <= dt.date(2024, 7, 1):
        instant = dt.datetime.combine(day, dt.time(0, 15))
        tags, events = simulate(list(stays_at(encounters, instant)), list(tags.elements()), True, day - dt.timedelta(days=1))
        replayed.update({(patient, category, event): n for (patient, category, event), n in events.items()})
        day += dt.timedelta(days=1)
    got = jobs.legacy_run_comparison(spark, folder).collect()
    logged = Counter((at.date(), p, c, e) for at, p, c, e in log if at and dt.date(2024, 6, 24) <= at.date() <= dt.date(2024, 6, 30))
    for row in got:
        assert row["logged"] == logged[row["day"], row["patient_id"], row["category"], row["event"]] != row["replayed"]
        assert row["replayed"] <= replayed[row["patient_id"], row["category"], row["event"]]
    assert got and sum(row["logged"] for row in got) <= sum(logged.values())
