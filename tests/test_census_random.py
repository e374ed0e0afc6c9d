"""The pre-aggregated census equals enumerating every (stay, tag) pair, on random inputs."""

import datetime as dt
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from staywatch.model import STAYS, TAGS, Policy
from staywatch.operators.census import pending_action_census, stay_tag_actions

T = dt.datetime(2024, 7, 1, 0, 15)
YESTERDAY = dt.date(2024, 6, 30)

stay = st.tuples(
    st.integers(1, 6),
    st.sampled_from(["I", "I", "I", "A", " I", None]),
    st.one_of(st.none(), st.integers(-2 * 86400, 45 * 86400)),
    st.sampled_from([None, None, YESTERDAY, dt.date(2024, 7, 1), dt.date(2024, 6, 1)]),
)
tag = st.tuples(st.integers(1, 6), st.sampled_from([46, 47, 12, 13, None]))


def age(seconds):
    return int((Decimal(seconds) / Decimal(86400)).quantize(Decimal(1), rounding=ROUND_HALF_UP))


def brute_force(stays, tags):
    counts = Counter()
    for patient, kind, seconds, discharge in stays:
        if kind != "I" or seconds is None:
            continue
        a, is_open = age(seconds), discharge is None
        if a < 15 or not (is_open or discharge == YESTERDAY):
            continue
        cats = [c for p, c in tags if p == patient] or [None]
        for c in cats:
            if c is None and is_open:
                counts["I"] += 1
            elif c == 46 and a >= 30:
                counts["U"] += 1
            elif c is not None and not is_open:
                counts["D"] += 1
            elif c is not None and c not in (46, 47) and is_open:
                counts["A"] += 1
            else:
                counts["NA"] += 1
    return counts


@settings(max_examples=12, deadline=None)
@given(st.lists(stay, max_size=25), st.lists(tag, max_size=12))
def test_census_matches_enumeration(spark, stays, tags):
    # invented patients and stays, made up for the test
    stay_rows = [
        (i, p, k, None if s is None else T - dt.timedelta(seconds=s), d, None) for i, (p, k, s, d) in enumerate(stays)
    ]
    tag_rows = [(i, p, c) for i, (p, c) in enumerate(tags)]
    stays_df = spark.createDataFrame(stay_rows, STAYS).where("stay_type = 'I'")
    tags_df = spark.createDataFrame(tag_rows, TAGS)
    got = Counter({r["action"]: r["n"] for r in pending_action_census(stays_df, tags_df, T, Policy()).collect()})
    assert got == brute_force(stays, tags)
    listed = Counter(r["action"] for r in stay_tag_actions(stays_df, tags_df, T, Policy()).collect())
    assert listed == got


def test_policy_rejects_bad_thresholds():
    with pytest.raises(ValueError):
        Policy(risk_days=30, long_days=15)
    with pytest.raises(ValueError):
        Policy(risk_days=0)
    with pytest.raises(ValueError):
        Policy(risk_category=5, long_category=5)
