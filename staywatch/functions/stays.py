"""Predicates on stays and tags, and the classification of pending actions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from staywatch.functions.time import at_least_cutoff, ntz_literal, parse_instant
from staywatch.model import Policy


def is_inpatient(policy: Policy) -> Column:
    """Stay type equals the configured inpatient code exactly (no cleaning)."""
    return F.col("stay_type") == F.lit(policy.stay_type)


def is_open() -> Column:
    """A stay is open while it has no discharge day."""
    return F.col("discharge_date").isNull()


def yesterday(as_of: str | dt.datetime) -> dt.date:
    return parse_instant(as_of).date() - dt.timedelta(days=1)


def left_yesterday(as_of: str | dt.datetime) -> Column:
    """Discharged on the calendar day before the run instant."""
    return F.col("discharge_date") == F.lit(yesterday(as_of))


def aged(as_of: str | dt.datetime, days: int, admitted_at: str = "admitted_at") -> Column:
    """Rounded age at ``as_of`` is at least ``days``; null admissions fail.

    Written as a cut-off on the admission instant so the filter is pushed
    down to the scan.
    """
    return F.col(admitted_at) <= ntz_literal(at_least_cutoff(as_of, days))


def is_managed(policy: Policy, category: str = "category") -> Column:
    """Category is one of the two tiers this job owns (null for null)."""
    return F.col(category).isin(*policy.managed)


def is_foreign(policy: Policy, category: str = "category") -> Column:
    """Non-null category owned by another process."""
    return F.col(category).isNotNull() & ~F.col(category).isin(*policy.managed)


def tier(age: Column, policy: Policy) -> Column:
    """Risk tier from ``risk_days`` up to ``long_days - 1``, long stay from ``long_days``."""
    return (
        F.when(age >= F.lit(policy.long_days), F.lit(policy.long_category))
        .when(age >= F.lit(policy.risk_days), F.lit(policy.risk_category))
        .cast("int")
    )


def action(category: Column, open_: Column, aged_long: Column, policy: Policy) -> Column:
    """Pending action of a (stay, tag) pair, first match wins.

    ``I`` enrol (no tag or a null-category tag, open), ``U`` escalate (risk
    tag, long-stay age, open or not), ``D`` discharge (any tag, closed),
    ``A`` replace (foreign tag, open), else ``NA``.
    """
    return (
        F.when(category.isNull() & open_, F.lit("I"))
        .when((category == F.lit(policy.risk_category)) & aged_long, F.lit("U"))
        .when(category.isNotNull() & ~open_, F.lit("D"))
        .when(~category.isin(*policy.managed) & open_, F.lit("A"))
        .otherwise(F.lit("NA"))
    )
