"""Zoneless time arithmetic.

All instants are ``TIMESTAMP_NTZ`` so results never depend on the session
time zone.  The run instant is a Python value, turned into a literal once per
run; thresholds on the rounded age are rewritten as cut-offs on the
admission instant so they reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def parse_instant(value: str | dt.datetime | dt.date) -> dt.datetime:
    """Normalise a run instant to a naive ``datetime`` in whole seconds."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    elif isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime.combine(value, dt.time())
    if value.tzinfo is not None:
        raise ValueError("run instants are zoneless; pass a naive datetime")
    return value.replace(microsecond=0)


def run_instant(spark) -> dt.datetime:
    """The current local time of the session, read once, in whole seconds."""
    return parse_instant(spark.range(1).select(F.localtimestamp().alias("t")).first()["t"])


def ntz_literal(value: dt.datetime) -> Column:
    """A ``TIMESTAMP_NTZ`` literal (``lit(datetime)`` would be zoned)."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def as_of_column(as_of: str | dt.datetime) -> Column:
    """The run instant ``T`` as a zoneless literal."""
    return ntz_literal(parse_instant(as_of))


def elapsed_seconds(start: Column | str, as_of: str | dt.datetime) -> Column:
    """Whole seconds from ``start`` to the run instant (negative if later)."""
    return F.timestamp_diff("SECOND", F.col(start) if isinstance(start, str) else start, as_of_column(as_of))


def elapsed_days(start: Column | str, as_of: str | dt.datetime) -> Column:
    """Elapsed time in fractional days, ``seconds / 86400``."""
    return (elapsed_seconds(start, as_of) / F.lit(float(SECONDS_PER_DAY))).cast("double")


def rounded_days(seconds: Column) -> Column:
    """Seconds as whole days, halves away from zero."""
    return F.round(seconds / F.lit(float(SECONDS_PER_DAY)), 0).cast("int")


def age_days(start: Column | str, as_of: str | dt.datetime) -> Column:
    """Elapsed days rounded to an integer, halves away from zero."""
    return F.round(elapsed_days(start, as_of), 0).cast("int")


def at_least_cutoff(as_of: str | dt.datetime, days: int) -> dt.datetime:
    """Latest admission instant whose rounded age at ``as_of`` is ``>= days``.

    For whole ``days >= 1``, ``round(x) >= days`` holds exactly when
    ``x >= days - 0.5``, i.e. the admission is at least ``days`` days less
    12 hours before the run instant.
    """
    if not isinstance(days, int) or days < 1:
        raise ValueError("age thresholds are whole days >= 1")
    return parse_instant(as_of) - dt.timedelta(days=days) + dt.timedelta(hours=12)


def seconds_until_age(days: int) -> int:
    """Seconds after admission at which the rounded age reaches ``days``."""
    return days * SECONDS_PER_DAY - SECONDS_PER_DAY // 2


def discharge_instant(discharged_at: str = "discharged_at", discharge_date: str = "discharge_date") -> Column:
    """The discharge time, else midnight of the discharge day, else null."""
    return F.coalesce(F.col(discharged_at), F.col(discharge_date).cast("timestamp_ntz"))
