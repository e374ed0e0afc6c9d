"""Rule comparison and risk scores on small tables; the SQL tests cover the other reports on past nights."""

import datetime as dt
import os

import pytest

from staywatch import jobs
from staywatch.model import ENCOUNTERS, TAGS, Policy
from staywatch.operators.outlook import long_stay_risk_scores
from staywatch.operators.timelines import tag_accuracy_history, threshold_sweep
from staywatch.plans.comparison import compare_rules
from staywatch.plans.store import TagStore
from staywatch.sources import tables

T = dt.datetime(2024, 3, 31, 0, 15)
DAY = dt.timedelta(days=1)


def stay(number, patient, age, lasted=None):
    admitted = T - age * DAY
    left = None if lasted is None else admitted + lasted * DAY
    return (number, patient, "I", admitted, left and left.date(), left, left or admitted)


def test_rules_differ_where_a_closed_stay_escalates(spark, scratch):
    encounters = spark.createDataFrame(
        [stay(1, 1, 20), stay(2, 1, 200, 5), stay(3, 2, 20), stay(4, 3, 40), stay(5, 4, 5)], ENCOUNTERS
    )
    tags = spark.createDataFrame([(1, 1, 46), (2, 1, 46), (3, 2, 46), (4, 3, 46), (5, 4, None)], TAGS)
    present, corrected = Policy(), Policy(gated=False, escalate_open_only=True)
    stores = [TagStore(spark, f"{scratch}/{name}") for name in ("present", "corrected")]
    compare = lambda: compare_rules(
        encounters, tags, T.date() - DAY, T.date(), (present, stores[0]), (corrected, stores[1])
    )
    first = sorted(map(tuple, compare().collect()))
    # Patient 1 loses both risk tags because of the stay that ended long ago, and is enrolled anew the night after,
    # when patient 3 no longer opens the gate of the escalation.
    assert first == [((T - DAY).date(), 1, 46, 0, 2), (T.date(), 1, 46, 1, 2)]
    assert sorted(map(tuple, compare().collect())) == first, "finished nights are taken as they are"


def test_chance_follows_own_history(spark):
    past = [stay(i, 1, 100 + i, 60) for i in range(20)] + [stay(100 + i, 100 + i, 100, 3) for i in range(60)]
    now = [stay(900, 1, 2), stay(901, 2, 2), stay(902, 3, 40), stay(903, 4, 8, 2), stay(904, 5, 10)]
    scores = long_stay_risk_scores(spark.createDataFrame(past + now, ENCOUNTERS), T, Policy(), weight=20)
    got = {row["stay_id"]: (row["age"], round(row["probability"], 6)) for row in scores.collect()}
    # 21 of 81 earlier stays that lasted two days became long; all of those that lasted ten did.
    assert got == {900: (2, round((20 + 20 * 21 / 81) / 40, 6)), 901: (2, round(21 / 81, 6)), 904: (10, 1.0)}
    assert long_stay_risk_scores(spark.createDataFrame([], ENCOUNTERS), T, Policy()).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_scores_beat_the_age_alone_and_see_no_future(spark, data_dir, folder):
    encounters = tables.read_encounters(spark, os.path.join(data_dir, folder))
    at = dt.datetime(2024, 6, 1, 0, 15)
    lasted = {}
    for row in encounters.where("stay_type = 'I' and admitted_at is not null").collect():
        end = row["discharged_at"] or (row["discharge_date"] and dt.datetime.combine(row["discharge_date"], dt.time()))
        lasted[row["stay_id"]] = end is None or end >= row["admitted_at"] + 29.5 * DAY
    error = lambda weight: sum(
        (row["probability"] - lasted[row["stay_id"]]) ** 2
        for row in long_stay_risk_scores(encounters, at, Policy(), weight).collect()
    )
    assert error(20.0) < 0.9 * error(1e12)

    known = "case when discharged_at > timestamp_ntz '2024-06-01 00:15:00' then null else {0} end as {0}"
    columns = [known.format(name) if name.startswith("discharge") else name for name in ENCOUNTERS.names]
    unknown = encounters.where("admitted_at <= timestamp_ntz '2024-06-01 00:15:00'").selectExpr(*columns)
    scored = lambda rows: {tuple(row) for row in long_stay_risk_scores(rows, at, Policy()).collect()}
    assert scored(unknown) == scored(encounters)


def test_reports_on_empty_tables(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    stays = tables.read_encounters(spark, folder).where("false")
    log = tables.read_tag_log(spark, folder).where("false")
    sizes = threshold_sweep(stays, T.date(), T.date() + DAY).collect()
    assert len(sizes) == 1770 and not any(row["risk_max"] or row["long_mean"] for row in sizes)
    months = tag_accuracy_history(stays, log, T.date(), T.date() + DAY, Policy()).collect()
    assert len(months) == 4 and not any(row["due"] or row["held"] for row in months)
    assert jobs.late_data_tag_errors(spark, folder).columns == ["day", "patient_id", "known", "actual"]
