"""Catching up after the job stopped: run every pending day, recording attempts.

The days to do come from the run history (``operators.runs.resume_after_stop``):
everything after the last successful day up to the current run day.  Each
day runs as one nightly run on encounters masked to its instant, carrying
tags forward through the store.  Every attempt is appended to the run
history with its start, end, status and error text, and the catch-up stops
at the first failed day so later days never run on a wrong basis.
"""

from __future__ import annotations

import datetime as dt
import traceback

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staywatch.model import RUN_HISTORY, Policy
from staywatch.operators.history import masked_stays_as_of
from staywatch.operators.runs import resume_after_stop
from staywatch.plans.job import run_and_write
from staywatch.plans.store import TagStore
from staywatch.session import path_exists


def run_pending_days(
    encounters: DataFrame,
    tags: DataFrame,
    run_history: DataFrame,
    as_of: dt.datetime,
    store: TagStore,
    history_out: str,
    policy: Policy = Policy(),
    audit_high_water: int = 0,
) -> list[tuple[dt.date, str]]:
    """Run the pending days in date order; returns (day, status) per attempt.

    ``tags`` are the tags to start from when ``store`` has no run before the
    first pending day; later days use the previous day's written tags.  Attempts are appended to ``history_out``;
    what earlier catch-ups wrote there counts as history too, so no day is run
    again and no key is given twice.
    """
    spark = encounters.sparkSession
    if path_exists(spark, history_out):
        run_history = run_history.select(*RUN_HISTORY.names).unionByName(spark.read.schema(RUN_HISTORY).parquet(history_out))
    pending = [(r["run_date"], r["as_of"]) for r in resume_after_stop(run_history, as_of).collect()]
    next_id = (run_history.agg(F.max("run_id")).first()[0] or 0) + 1
    carried = store.tags_before(pending[0][0]) if pending else None
    current = tags if carried is None else carried
    outcomes = []
    for day, instant in pending:
        started = dt.datetime.now().replace(microsecond=0)
        status, message = "ok", None
        try:
            if store.is_done(day):
                current = store.read_tags(day)
            else:
                run_and_write(masked_stays_as_of(encounters, instant), current, instant, store, policy, audit_high_water)
                current = store.read_tags(day)
        except Exception:
            status, message = "failed", traceback.format_exc()
        finished = dt.datetime.now().replace(microsecond=0)
        spark.createDataFrame([(next_id, instant, started, finished, status, message)], RUN_HISTORY).coalesce(1).write.mode(
            "append"
        ).parquet(history_out)
        next_id += 1
        outcomes.append((day, status))
        if status != "ok":
            break
    return outcomes
