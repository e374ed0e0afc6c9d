"""Dwell-time pairing against a first-in first-out simulation on invented logs."""

import datetime as dt
import random

import pytest

from staywatch.model import TAG_LOG
from staywatch.operators.taglog import tag_dwell_times

BASE = dt.datetime(2024, 1, 1)


def simulate(rows):
    """Replay events in (occurred_at, audit_id) order with a queue of open additions."""
    out = {}
    groups = {}
    for audit_id, category, occurred_at, _actor, event, patient_id in rows:
        norm = (event or "").strip().upper()
        if norm not in ("INC", "EXC") or category is None:
            continue
        groups.setdefault((patient_id, category), []).append((occurred_at, audit_id, norm))
    for (patient_id, category), events in groups.items():
        queue = []
        for occurred_at, audit_id, norm in sorted(events):
            if norm == "INC":
                queue.append((audit_id, occurred_at))
                out[audit_id] = (patient_id, category, occurred_at, None)
            elif queue:
                inc_id, added = queue.pop(0)
                out[inc_id] = (patient_id, category, added, occurred_at)
    return out


def random_log(seed, n):
    rnd = random.Random(seed)
    rows = []
    for audit_id in rnd.sample(range(1, 10 * n), n):
        occurred = BASE + dt.timedelta(seconds=rnd.choice([0, 3600, 86400, 86400 * 3, rnd.randrange(86400 * 20)]))
        event = rnd.choice(["INC", "EXC", "inc ", " EXC", None, "???"])
        category = rnd.choice([46, 47, None])
        rows.append((audit_id, category, occurred, "svc", event, rnd.choice([1, 2, 999])))
    return rows


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_pairs_match_fifo_simulation(spark, seed):
    rows = random_log(seed, 300)
    got = {
        r["inc_audit_id"]: (r["patient_id"], r["category"], r["added_at"], r["removed_at"])
        for r in tag_dwell_times(spark.createDataFrame(rows, TAG_LOG)).collect()
    }
    assert got == simulate(rows)


def test_removal_without_open_addition_is_ignored(spark):
    rows = [
        (1, 46, BASE, "svc", "EXC", 5),
        (2, 46, BASE + dt.timedelta(days=1), "svc", "INC", 5),
        (3, 46, BASE + dt.timedelta(days=3), "svc", "EXC", 5),
        (4, 46, BASE + dt.timedelta(days=3), "svc", "EXC", 5),
    ]
    [row] = tag_dwell_times(spark.createDataFrame(rows, TAG_LOG)).collect()
    assert row["inc_audit_id"] == 2 and row["removed_at"] == BASE + dt.timedelta(days=3)
    assert row["dwell_days"] == pytest.approx(2.0)


@pytest.mark.parametrize("seed", [4, 5])
def test_flapping_matches_simulation(spark, seed):
    from staywatch.operators.taglog import tag_flapping

    rows = random_log(seed, 300)
    groups = {}
    for audit_id, category, occurred_at, _actor, event, patient_id in rows:
        norm = (event or "").strip().upper()
        if norm in ("INC", "EXC") and category is not None:
            groups.setdefault((patient_id, category), []).append((occurred_at, audit_id, norm))
    want = set()
    for (patient_id, category), events in groups.items():
        last = None
        for occurred_at, audit_id, norm in sorted(events):
            if norm == "INC" and last is not None and (occurred_at - last).total_seconds() <= 7 * 86400:
                want.add((audit_id, patient_id, category, last))
            if norm == "EXC":
                last = occurred_at
    got = {
        (r["inc_audit_id"], r["patient_id"], r["category"], r["removed_at"])
        for r in tag_flapping(spark.createDataFrame(rows, TAG_LOG)).collect()
    }
    assert got == want
