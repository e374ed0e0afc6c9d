"""Schemas, the tagging policy and the result of a run."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import types as T

ENCOUNTERS = T.StructType(
    [
        T.StructField("stay_id", T.LongType()),
        T.StructField("patient_id", T.LongType()),
        T.StructField("stay_type", T.StringType()),
        T.StructField("admitted_at", T.TimestampNTZType()),
        T.StructField("discharge_date", T.DateType()),
        T.StructField("discharged_at", T.TimestampNTZType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)

#: The stay columns the tagging steps use (encounters without updated_at).
STAYS = T.StructType([f for f in ENCOUNTERS.fields if f.name != "updated_at"])

ENCOUNTER_CHANGES = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("stay_id", T.LongType()),
        T.StructField("patient_id", T.LongType()),
        T.StructField("op", T.StringType()),
        T.StructField("changed_at", T.TimestampNTZType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("stay_type", T.StringType()),
        T.StructField("admitted_at", T.TimestampNTZType()),
        T.StructField("discharge_date", T.DateType()),
        T.StructField("discharged_at", T.TimestampNTZType()),
    ]
)

TAGS = T.StructType(
    [
        T.StructField("tag_id", T.LongType()),
        T.StructField("patient_id", T.LongType()),
        T.StructField("category", T.IntegerType()),
    ]
)

TAG_LOG = T.StructType(
    [
        T.StructField("audit_id", T.LongType()),
        T.StructField("category", T.IntegerType()),
        T.StructField("occurred_at", T.TimestampNTZType()),
        T.StructField("actor", T.StringType()),
        T.StructField("event", T.StringType()),
        T.StructField("patient_id", T.LongType()),
    ]
)

CATEGORIES = T.StructType(
    [
        T.StructField("category", T.IntegerType()),
        T.StructField("label", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("active", T.BooleanType()),
    ]
)

RUN_HISTORY = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("as_of", T.TimestampNTZType()),
        T.StructField("started_at", T.TimestampNTZType()),
        T.StructField("finished_at", T.TimestampNTZType()),
        T.StructField("status", T.StringType()),
        T.StructField("message", T.StringType()),
    ]
)

#: Audit rows written by a run, partitioned by run_date.
AUDIT = T.StructType(
    [
        T.StructField("audit_id", T.LongType()),
        T.StructField("patient_id", T.LongType()),
        T.StructField("category", T.IntegerType()),
        T.StructField("event", T.StringType()),
        T.StructField("occurred_at", T.TimestampNTZType()),
        T.StructField("actor", T.StringType()),
        T.StructField("run_date", T.DateType()),
    ]
)

REPORT = T.StructType(
    [
        T.StructField("phase", T.StringType()),
        T.StructField("ran", T.BooleanType()),
        T.StructField("planned", T.LongType()),
        T.StructField("tags_added", T.LongType()),
        T.StructField("tags_removed", T.LongType()),
        T.StructField("audit_rows", T.LongType()),
    ]
)

#: Audit rows as runs write them: equal removals of one stay stand in one row, with the first of their keys.
AUDIT_GROUPS = T.StructType([*AUDIT.fields, T.StructField("repeats", T.LongType())])

#: Default nightly run instant used by the reports when none is given.
DEFAULT_AS_OF = dt.datetime(2024, 7, 1, 0, 15, 0)

#: Phases of the nightly run, in execution order, keyed by their census action.
PHASES = ("D", "I", "U", "A")


@dataclass(frozen=True)
class Policy:
    """Thresholds, codes and switches of the tagging job.

    ``risk_days`` and ``long_days`` are whole days; an age is the elapsed time
    rounded half away from zero, so the tiers start 12 hours before the
    nominal day count.  ``gated`` runs a phase only when the census has its
    action; ``escalate_open_only`` removes risk tags at escalation only for
    patients whose *open* stay has reached the long-stay threshold.
    """

    risk_days: int = 15
    long_days: int = 30
    risk_category: int = 46
    long_category: int = 47
    stay_type: str = "I"
    actor: str = "svc_stay_tagger"
    gated: bool = True
    escalate_open_only: bool = False
    id_buckets: int = 256

    def __post_init__(self) -> None:
        if not (isinstance(self.risk_days, int) and isinstance(self.long_days, int)):
            raise ValueError("risk_days and long_days must be whole days")
        if not 1 <= self.risk_days < self.long_days:
            raise ValueError("require 1 <= risk_days < long_days")
        if self.risk_category == self.long_category:
            raise ValueError("risk and long-stay categories must differ")
        if self.id_buckets < 1:
            raise ValueError("id_buckets must be positive")

    @property
    def managed(self) -> tuple[int, int]:
        return (self.risk_category, self.long_category)


@dataclass
class RunResult:
    """Outputs of one nightly run: tags after the run, audit rows, report.

    ``tag_high_water`` and ``audit_high_water`` are the largest keys issued so
    far; a following run continues from them so deleted keys are never reused.
    ``audit_groups`` has the rows of ``audit`` with equal ones put together.
    """

    tags: DataFrame
    audit: DataFrame
    report: DataFrame
    census: list[tuple[str, int]] = field(default_factory=list)
    tag_high_water: int = 0
    audit_high_water: int = 0
    audit_groups: DataFrame | None = None
