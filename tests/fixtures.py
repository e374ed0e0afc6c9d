"""Small hand-made hospital tables for golden cases (all rows are invented)."""

from __future__ import annotations

import datetime as dt

from staywatch.model import ENCOUNTERS, TAGS

T = dt.datetime(2024, 3, 31, 0, 15, 0)
YESTERDAY = dt.datetime(2024, 3, 30, 14, 15)
TODAY = dt.datetime(2024, 3, 31, 0, 10)
EARLIER = dt.datetime(2024, 3, 28, 14, 15)


def days_before(n: int) -> dt.datetime:
    return T - dt.timedelta(days=n)


# patient -> list of (admitted_at, discharged_at or None, stay_type)
STAYS = {
    1: [(days_before(5), None, "I")],
    2: [(dt.datetime(2024, 3, 16, 12, 15, 1), None, "I")],
    3: [(dt.datetime(2024, 3, 16, 12, 15, 0), None, "I")],
    4: [(days_before(40), None, "I")],
    5: [(dt.datetime(2024, 3, 1, 12, 15, 1), None, "I")],
    6: [(dt.datetime(2024, 3, 1, 12, 15, 0), None, "I")],
    7: [(days_before(40), None, "I")],
    8: [(days_before(20), YESTERDAY, "I")],
    9: [(days_before(40), YESTERDAY, "I")],
    10: [(days_before(20), None, "I")],
    11: [(days_before(40), None, "I")],
    12: [(days_before(40), None, "X")],
    13: [(days_before(30), YESTERDAY, "I")],
    14: [(days_before(20), None, "I"), (days_before(200), days_before(190), "I")],
    15: [(days_before(20), YESTERDAY, "I")],
    16: [(days_before(5), YESTERDAY, "I")],
    17: [(days_before(40), EARLIER, "I")],
    18: [(days_before(20), None, "I"), (days_before(21), None, "I")],
    19: [(days_before(20), None, "I")],
    20: [(days_before(20), TODAY, "I")],
    21: [(days_before(20), None, "I")],
    22: [(days_before(20), None, "I")],
}

# patient -> categories held before the run (None is a null-category tag)
TAGS_BEFORE = {
    5: [46], 6: [46], 7: [47], 8: [46], 9: [47], 10: [12], 11: [12], 13: [46], 14: [46],
    15: [12], 16: [47], 17: [47], 19: [None], 20: [46], 21: [47], 22: [12, 13],
}


def encounters(spark, patients=None):
    rows = []
    stay_id = 100
    for patient, stays in STAYS.items():
        if patients is not None and patient not in patients:
            continue
        for admitted, discharged, kind in stays:
            stay_id += 1
            rows.append(
                (stay_id, patient, kind, admitted, discharged.date() if discharged else None, discharged,
                 discharged or admitted)
            )
    return spark.createDataFrame(rows, ENCOUNTERS)


def tags(spark, patients=None):
    rows = []
    tag_id = 1000
    for patient, cats in TAGS_BEFORE.items():
        if patients is not None and patient not in patients:
            continue
        for cat in cats:
            tag_id += 1
            rows.append((tag_id, patient, cat))
    return spark.createDataFrame(rows, TAGS)
