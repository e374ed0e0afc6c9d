"""Hand-traced runs over 22 invented patients at 2024-03-31 00:15:00."""

from collections import Counter

import pytest

from staywatch.model import Policy
from staywatch.operators.census import inpatient_stays, pending_action_census
from staywatch.plans.nightly import nightly_run
from tests import fixtures as fx

D = fx.YESTERDAY
T = fx.T


def tag_bag(df):
    return Counter((r["patient_id"], r["category"]) for r in df.collect())


def audit_bag(df):
    return Counter((r["patient_id"], r["event"], r["category"], r["occurred_at"]) for r in df.collect())


def run(spark, patients=None, **switches):
    return nightly_run(fx.encounters(spark, patients), fx.tags(spark, patients), T, Policy(**switches))


def test_census_counts_pairs_per_action(spark):
    census = pending_action_census(inpatient_stays(fx.encounters(spark), Policy()), fx.tags(spark), T, Policy())
    assert dict((r["action"], r["n"]) for r in census.collect()) == {"I": 5, "U": 2, "D": 3, "A": 4, "NA": 4}


def test_all_gates_open(spark):
    result = run(spark)
    assert tag_bag(result.tags) == Counter(
        {(3, 46): 1, (4, 47): 1, (5, 46): 1, (6, 47): 1, (7, 47): 1, (10, 46): 1, (11, 47): 1, (14, 46): 1,
         (15, 12): 1, (17, 47): 1, (18, 46): 2, (19, None): 1, (19, 46): 1, (20, 46): 1, (21, 47): 1, (22, 46): 1}
    )
    expected_audit = Counter({
        (8, "EXC", 46, D): 1, (9, "EXC", 47, D): 1, (13, "EXC", 46, D): 1, (16, "EXC", 47, D): 1,
        (3, "INC", 46, T): 1, (4, "INC", 47, T): 1, (18, "INC", 46, T): 2,
        (6, "EXC", 46, T): 1, (6, "INC", 47, T): 1, (11, "INC", 47, T): 1,
        (10, "EXC", 12, T): 1, (11, "EXC", 12, T): 1, (22, "EXC", 12, T): 1, (22, "EXC", 13, T): 1,
        (10, "INC", 46, T): 1, (14, "INC", 46, T): 1, (19, "INC", 46, T): 1, (22, "INC", 46, T): 1,
    })
    assert audit_bag(result.audit) == expected_audit
    report = {r["phase"]: tuple(r)[1:] for r in result.report.collect()}
    assert report == {
        "D": (True, 3, 0, 4, 4),
        "I": (True, 5, 4, 0, 4),
        "U": (True, 2, 2, 2, 3),
        "A": (True, 4, 4, 4, 8),
    }


def test_keys_are_fresh_and_unique(spark):
    result = run(spark)
    tags = result.tags.collect()
    ids = [r["tag_id"] for r in tags]
    assert len(ids) == len(set(ids))
    before = max(r["tag_id"] for r in fx.tags(spark).collect())
    new = sorted(i for i in ids if i > before)
    assert new == list(range(before + 1, before + 1 + len(new)))
    assert len(new) == 10
    audit_ids = sorted(r["audit_id"] for r in result.audit.collect())
    assert audit_ids == list(range(1, 20))
    assert {r["actor"] for r in result.audit.collect()} == {Policy().actor}


def test_closed_gates_leave_discharge_for_later(spark):
    result = run(spark, [5, 7, 16])
    assert tag_bag(result.tags) == Counter({(5, 46): 1, (7, 47): 1, (16, 47): 1})
    assert result.audit.count() == 0
    ungated = run(spark, [5, 7, 16], gated=False)
    assert (16, 47) not in tag_bag(ungated.tags)
    assert audit_bag(ungated.audit) == Counter({(16, "EXC", 47, D): 1})


def test_escalation_removes_discharged_risk_tag_unaudited(spark):
    result = run(spark, [7, 13])
    assert tag_bag(result.tags) == Counter({(7, 47): 1})
    assert result.audit.count() == 0
    ungated = run(spark, [7, 13], gated=False)
    assert audit_bag(ungated.audit) == Counter({(13, "EXC", 46, D): 1})


def test_escalation_uses_closed_stays_unless_open_only(spark):
    first = run(spark, [6, 14])
    assert tag_bag(first.tags) == Counter({(6, 47): 1})
    assert audit_bag(first.audit) == Counter({(6, "EXC", 46, T): 1, (6, "INC", 47, T): 1})
    again = nightly_run(fx.encounters(spark, [6, 14]), first.tags, T, Policy())
    assert tag_bag(again.tags) == Counter({(6, 47): 1, (14, 46): 1})
    assert audit_bag(again.audit) == Counter({(14, "INC", 46, T): 1})
    fixed = run(spark, [6, 14], escalate_open_only=True)
    assert tag_bag(fixed.tags) == Counter({(6, 47): 1, (14, 46): 1})


def test_replace_only_gate_orders_removal_before_grant(spark):
    result = run(spark, [7, 11])
    assert tag_bag(result.tags) == Counter({(7, 47): 1, (11, 47): 1})
    rows = sorted(result.audit.collect(), key=lambda r: r["audit_id"])
    assert [(r["event"], r["category"]) for r in rows] == [("EXC", 12), ("INC", 47)]
    ungated = run(spark, [7, 11], gated=False)
    rows = sorted(ungated.audit.collect(), key=lambda r: r["audit_id"])
    assert [(r["event"], r["category"]) for r in rows] == [("INC", 47), ("EXC", 12)]


def test_null_category_blocks_enrolment(spark):
    result = run(spark, [7, 19])
    assert tag_bag(result.tags) == Counter({(7, 47): 1, (19, None): 1})
    assert {r["phase"]: r["ran"] for r in result.report.collect()}["I"] is True
    ungated = run(spark, [7, 19], gated=False)
    assert tag_bag(ungated.tags) == Counter({(7, 47): 1, (19, None): 1, (19, 46): 1})


def test_census_without_nothing_to_do_row_still_runs(spark):
    result = run(spark, [3])
    assert tag_bag(result.tags) == Counter({(3, 46): 1})


def test_empty_input_is_not_an_error(spark):
    result = run(spark, [])
    assert result.tags.count() == 0
    assert result.audit.count() == 0
    assert [r["ran"] for r in result.report.collect()] == [False] * 4


@pytest.mark.parametrize("partitions", [1, 7])
def test_results_do_not_depend_on_partitioning(spark, partitions):
    base = run(spark)
    enc = fx.encounters(spark).repartition(partitions)
    tags = fx.tags(spark).repartition(partitions)
    other = nightly_run(enc, tags, T, Policy())
    assert sorted(map(tuple, base.tags.collect())) == sorted(map(tuple, other.tags.collect()))
    assert sorted(map(tuple, base.audit.collect())) == sorted(map(tuple, other.audit.collect()))


def test_nothing_to_do_census(spark):
    from staywatch.operators.census import is_noop

    policy = Policy()
    stays = inpatient_stays(fx.encounters(spark, [5, 7]), policy)
    assert is_noop(pending_action_census(stays, fx.tags(spark, [5, 7]), T, policy))
    assert not is_noop(pending_action_census(inpatient_stays(fx.encounters(spark), policy), fx.tags(spark), T, policy))
    assert is_noop(pending_action_census(inpatient_stays(fx.encounters(spark, []), policy), fx.tags(spark, []), T, policy))


def test_run_instant_defaults_to_the_clock(spark):
    from staywatch.functions import run_instant

    before = run_instant(spark)
    result = nightly_run(fx.encounters(spark, [1]), fx.tags(spark, [1]))
    assert result.report.count() == 4
    assert before.microsecond == 0
