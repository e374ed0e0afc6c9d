"""Column expressions shared by every operator: time arithmetic and predicates."""

from staywatch.functions.time import (
    age_days,
    as_of_column,
    at_least_cutoff,
    discharge_instant,
    elapsed_days,
    elapsed_seconds,
    parse_instant,
    run_instant,
)
from staywatch.functions.stays import (
    action,
    aged,
    is_foreign,
    is_inpatient,
    is_managed,
    is_open,
    left_yesterday,
    tier,
)
from staywatch.functions.events import normalised_event, readable_event

__all__ = [
    "action",
    "age_days",
    "aged",
    "as_of_column",
    "at_least_cutoff",
    "discharge_instant",
    "elapsed_days",
    "elapsed_seconds",
    "is_foreign",
    "is_inpatient",
    "is_managed",
    "is_open",
    "left_yesterday",
    "normalised_event",
    "parse_instant",
    "readable_event",
    "run_instant",
    "tier",
]
