"""The backfill over the shared tables equals a plain replay, day by day."""

import datetime as dt
import os
from collections import Counter

from staywatch import jobs
from staywatch.sources import tables
from tests.test_run_random import simulate


def stays_at(encounters, instant):
    """What was known at the instant, as (patient, type, seconds since admission, discharge day)."""
    for stay in encounters:
        if stay["admitted_at"] is None or stay["admitted_at"] > instant:
            continue
        left = stay["discharged_at"]
        if left is None and stay["discharge_date"] is not None:
            left = dt.datetime.combine(stay["discharge_date"], dt.time())
        day = None if left is not None and left > instant else stay["discharge_date"]
        yield stay["patient_id"], stay["stay_type"], int((instant - stay["admitted_at"]).total_seconds()), day


def test_backfill_equals_daily_replay(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    encounters = tables.read_encounters(spark, folder).collect()
    before = tables.read_tags(spark, folder).collect()
    tags = Counter((tag["patient_id"], tag["category"]) for tag in before)
    day = jobs.BACKFILL_FIRST
    while day <= jobs.BACKFILL_LAST:
        stays = list(stays_at(encounters, dt.datetime.combine(day, dt.time(0, 15))))
        tags, _ = simulate(stays, list(tags.elements()), True, day - dt.timedelta(days=1))
        day += dt.timedelta(days=1)
    result = jobs.tag_backfill(spark, folder).collect()
    assert Counter((tag["patient_id"], tag["category"]) for tag in result) == tags
    assert len({tag["tag_id"] for tag in result}) == len(result)
    assert tags != Counter((tag["patient_id"], tag["category"]) for tag in before)
