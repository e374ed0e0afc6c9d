"""Run-history reports on small invented histories with edge cases."""

import datetime as dt

from staywatch.model import RUN_HISTORY
from staywatch.operators.runs import missed_run_days, resume_after_stop, run_attempt_summary

AS_OF = dt.datetime(2024, 1, 5, 0, 15)


def at(day, hour=0, minute=15):
    return dt.datetime(2024, 1, day, hour, minute)


def history(spark, rows):
    return spark.createDataFrame(rows, RUN_HISTORY)


def test_resume_starts_at_first_day_when_nothing_succeeded(spark):
    h = history(spark, [(1, at(3), at(3), at(3, 1), "failed", "boom"), (2, at(3), at(3, 2), None, "running", None)])
    rows = [tuple(r) for r in resume_after_stop(h, AS_OF).collect()]
    assert rows == [
        (dt.date(2024, 1, 3), at(3), 2, "running"),
        (dt.date(2024, 1, 4), at(4), 0, None),
        (dt.date(2024, 1, 5), at(5), 0, None),
    ]


def test_resume_ignores_gaps_before_the_last_success(spark):
    h = history(spark, [(1, at(1), at(1), at(1, 1), "ok", None), (2, at(3), at(3), at(3, 1), "ok", None)])
    assert [r["run_date"] for r in resume_after_stop(h, AS_OF).collect()] == [dt.date(2024, 1, 4), dt.date(2024, 1, 5)]


def test_missed_days_include_days_never_tried(spark):
    h = history(spark, [
        (1, at(1), at(1), at(1, 1), "ok", None),
        (2, at(3), at(3, 1), at(3, 2), "failed", "x"),
        (3, at(3), at(3, 3), None, "running", None),
    ])
    rows = sorted(tuple(r) for r in missed_run_days(h, AS_OF).collect())
    assert rows == [(dt.date(2024, 1, 2), 0, None), (dt.date(2024, 1, 3), 2, "running"), (dt.date(2024, 1, 4), 0, None)]


def test_latest_start_wins_and_ties_go_to_higher_run(spark):
    h = history(spark, [(5, at(2), at(2, 1), at(2, 2), "failed", None), (4, at(2), at(2, 1), None, "running", None)])
    [row] = [r for r in missed_run_days(h, AS_OF).collect() if r["run_date"] == dt.date(2024, 1, 2)]
    assert row["last_status"] == "failed"


def test_monthly_summary_counts_repeated_successes(spark):
    h = history(spark, [
        (1, at(1), at(1), at(1, 1), "ok", None),
        (2, at(1), at(1, 2), at(1, 3), "ok", None),
        (3, at(2), at(2), None, "running", None),
        (4, dt.datetime(2024, 2, 1, 0, 15), dt.datetime(2024, 2, 1, 0, 15), None, "failed", "x"),
    ])
    rows = {r["month"]: tuple(r)[1:] for r in run_attempt_summary(h).collect()}
    assert rows == {dt.date(2024, 1, 1): (3, 2, 0, 1, 1, 1), dt.date(2024, 2, 1): (1, 0, 1, 0, 0, 0)}


def test_empty_history_gives_no_rows(spark):
    h = history(spark, [])
    assert resume_after_stop(h, AS_OF).count() == 0
    assert missed_run_days(h, AS_OF).count() == 0
