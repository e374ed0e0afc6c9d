"""The whole nightly run equals a plain simulation of its steps, on random inputs."""

import datetime as dt
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from staywatch.model import ENCOUNTERS, TAGS, Policy
from staywatch.plans.nightly import nightly_run

T = dt.datetime(2024, 7, 1, 0, 15)
YESTERDAY = dt.date(2024, 6, 30)
MANAGED = (46, 47)

stay = st.tuples(
    st.integers(1, 5),
    st.sampled_from(["I", "I", "I", "A"]),
    st.one_of(st.none(), st.integers(0, 45 * 86400)),
    st.sampled_from([None, None, YESTERDAY, dt.date(2024, 7, 1), dt.date(2024, 5, 1)]),
)
tag = st.tuples(st.integers(1, 5), st.sampled_from([46, 47, 12, None]))


def age(seconds):
    return None if seconds is None else int((Decimal(seconds) / Decimal(86400)).quantize(Decimal(1), rounding=ROUND_HALF_UP))


def tier(a):
    return 47 if a >= 30 else 46


def simulate(stays, tags, gated, yesterday=YESTERDAY):
    """Apply the six steps to (patient, category) bags; returns tags after and audit events."""
    inpatient = [(p, age(s), d) for p, k, s, d in stays if k == "I"]
    open_ = [(p, a) for p, a, d in inpatient if d is None and a is not None]
    census = set()
    for p, a, d in inpatient:
        if a is None or a < 15 or not (d is None or d == yesterday):
            continue
        for c in [c for q, c in tags if q == p] or [None]:
            if c is None and d is None:
                census.add("I")
            elif c == 46 and a >= 30:
                census.add("U")
            elif c is not None and d is not None:
                census.add("D")
            elif c is not None and c not in MANAGED and d is None:
                census.add("A")
    runs = (lambda x: x in census) if gated else (lambda x: True)
    tags, events = list(tags), []
    if runs("D"):
        left = [p for p, a, d in inpatient if d == yesterday]
        events += [(p, c, "EXC") for p in left for q, c in tags if q == p and c in MANAGED]
        tags = [(p, c) for p, c in tags if not (c in MANAGED and p in left)]
    if runs("I"):
        held = {p for p, _ in tags}
        added = [(p, tier(a)) for p, a in open_ if a >= 15 and p not in held]
        tags += added
        events += [(p, c, "INC") for p, c in added]
    if runs("U"):
        events += [(p, 46, "EXC") for p, a in open_ if a >= 30 and (p, 46) in tags]
        reached = {p for p, a, d in inpatient if a is not None and a >= 30}
        tags = [(p, c) for p, c in tags if not (c == 46 and p in reached)]
        holders = {p for p, c in tags if c == 47}
        added = [(p, 47) for p, a in open_ if a >= 30 and p not in holders]
        tags += added
        events += [(p, c, "INC") for p, c in added]
    if runs("A"):
        reached = {p for p, a in open_ if a >= 15}
        foreign = [(p, c) for p, c in tags if c is not None and c not in MANAGED and p in reached]
        events += [(p, c, "EXC") for p, c in foreign]
        tags = [(p, c) for p, c in tags if not (c is not None and c not in MANAGED and p in reached)]
        holders = {p for p, c in tags if c in MANAGED}
        added = [(p, tier(a)) for p, a in open_ if a >= 15 and p not in holders]
        tags += added
        events += [(p, c, "INC") for p, c in added]
    return Counter(tags), Counter(events)


@settings(max_examples=8, deadline=None)
@given(st.lists(stay, min_size=1, max_size=14), st.lists(tag, max_size=8), st.booleans())
def test_run_matches_simulation(spark, stays, tags, gated):
    # invented patients and stays, made up for the test
    rows = []
    for i, (p, k, s, d) in enumerate(stays):
        admitted = None if s is None else T - dt.timedelta(seconds=s)
        discharged = None if d is None else dt.datetime.combine(d, dt.time(9))
        rows.append((i + 1, p, k, admitted, d, discharged, T))
    tag_rows = [(i + 1, p, c) for i, (p, c) in enumerate(tags)]
    result = nightly_run(spark.createDataFrame(rows, ENCOUNTERS), spark.createDataFrame(tag_rows, TAGS), T, Policy(gated=gated))
    want_tags, want_events = simulate(stays, tags, gated)
    assert Counter((r["patient_id"], r["category"]) for r in result.tags.collect()) == want_tags
    assert Counter((r["patient_id"], r["category"], r["event"]) for r in result.audit.collect()) == want_events
