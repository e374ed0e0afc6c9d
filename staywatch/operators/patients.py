"""What a nightly run decides, worked out once for each patient.

Whatever a phase does to a tag or for a stay depends only on how many stays and
tags of each kind the patient has.  So stays and tags are counted per patient
where they are read, the two small aggregates are joined, and the four phases
become arithmetic on one row: which tags go, which stays earn a new one and which
events are logged.  Stays and tags are then joined with these rows, which stand
in a table of their own, so that a patient with very many of either is split
over many tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staywatch.functions import aged, is_foreign, is_open, left_yesterday
from staywatch.model import PHASES, Policy


def patient_states(
    stays: DataFrame, tags: DataFrame, as_of: str | dt.datetime, policy: Policy, history: DataFrame | None = None
) -> DataFrame:
    """Counts of stays and tags for every patient that a run could act on.

    ``left`` counts stays discharged yesterday, ``open_*`` and ``left_*`` the
    open ones and yesterday's by tier, ``long_stay`` tells whether any stay that
    escalation looks at reached the long-stay age; ``risk``, ``long``,
    ``foreign`` and ``unnamed`` count tags.  ``history`` may give stays that
    only count for ``long_stay``.
    """
    long, risk = (F.coalesce(aged(as_of, days), F.lit(False)) for days in (policy.long_days, policy.risk_days))
    left = F.coalesce(left_yesterday(as_of), F.lit(False))
    rows = stays.where(is_open() | left | long).withColumn("now", F.lit(True))
    if history is not None:
        rows = rows.unionByName(history.where(long).withColumn("now", F.lit(False)), allowMissingColumns=True)
    opened = F.col("now") & is_open()
    left = F.col("now") & left
    counted = rows.groupBy("patient_id").agg(
        F.count_if(left).alias("left"),
        F.count_if(opened & risk & ~long).alias("open_risk"),
        F.count_if(opened & long).alias("open_long"),
        F.count_if(left & risk & ~long).alias("left_risk"),
        F.count_if(left & long).alias("left_long"),
        F.max(long & opened if policy.escalate_open_only else long).alias("long_stay"),
    )
    held = tags.groupBy("patient_id").agg(
        F.count_if(F.col("category") == F.lit(policy.risk_category)).alias("risk"),
        F.count_if(F.col("category") == F.lit(policy.long_category)).alias("long"),
        F.count_if(is_foreign(policy)).alias("foreign"),
        F.count_if(F.col("category").isNull()).alias("unnamed"),
    )
    acts = (F.col("left") + F.col("open_risk") + F.col("open_long") > 0) | (F.col("long_stay") & (F.col("risk") > 0))
    return counted.join(held, "patient_id", "left").fillna(0, ["risk", "long", "foreign", "unnamed"]).where(acts)


def census_of(states: DataFrame) -> dict[str, int]:
    """The pending actions, as ``pending_action_census`` counts them."""
    risk, long, foreign, unnamed = (F.col(name) for name in ("risk", "long", "foreign", "unnamed"))
    opened, left = F.col("open_risk") + F.col("open_long"), F.col("left_risk") + F.col("left_long")
    without = unnamed + (risk + long + foreign + unnamed == 0).cast("int")
    pairs = {
        "I": opened * without,
        "U": (F.col("open_long") + F.col("left_long")) * risk,
        "D": left * (long + foreign) + F.col("left_risk") * risk,
        "A": opened * foreign,
        "NA": opened * long + F.col("open_risk") * risk + left * without,
    }
    row = states.agg(*[F.sum(count).alias(action) for action, count in pairs.items()]).first()
    return {action: int(row[action]) for action in sorted(pairs) if row[action]}


def decisions(states: DataFrame, runs: dict[str, bool]) -> DataFrame:
    """The phases that run, applied to each patient in their order.

    Adds ``discharge``, ``escalate`` and ``replace``: whether managed, risk and
    foreign tags go; ``enrol``, ``promote`` and ``retag``: whether open stays
    earn a tag in the phases I, U and A; ``log_escalation``: whether open long
    stays log the end of a risk tag; and the tags that phases find, for
    the report.
    """
    goes = {phase: F.lit(runs[phase]) for phase in PHASES}
    col, none = F.col, F.lit(0)
    left_with = lambda gone, count: F.when(gone, none).otherwise(count)
    found = states.withColumn("opened", col("open_risk") + col("open_long"))
    found = found.withColumn("discharge", goes["D"] & (col("left") > 0))
    found = found.withColumns({f"{c}_d": left_with(col("discharge"), col(c)) for c in ("risk", "long")})
    found = found.withColumn("enrol", goes["I"] & (col("risk_d") + col("long_d") + col("foreign") + col("unnamed") == 0))
    found = found.withColumns({f"{c}_i": col(f"{c}_d") + left_with(~col("enrol"), col(f"open_{c}")) for c in ("risk", "long")})
    found = found.withColumns(
        {
            "log_escalation": goes["U"] & (col("risk_i") > 0),
            "escalate": goes["U"] & col("long_stay"),
            "promote": goes["U"] & (col("long_i") == 0),
        }
    )
    managed = left_with(col("escalate"), col("risk_i")) + col("long_i") + left_with(~col("promote"), col("open_long"))
    return found.withColumns({"replace": goes["A"] & (col("opened") > 0), "retag": goes["A"] & (managed == 0)})


def phase_sizes(decided: DataFrame) -> dict[str, tuple[int, int, int]]:
    """Tags added, tags removed and events logged by each phase."""
    count = lambda flag, value: F.coalesce(F.sum(F.when(F.col(flag), value)), F.lit(0))
    managed, opened, long = F.col("risk") + F.col("long"), F.col("opened"), F.col("open_long")
    enrolled, promoted, retagged = count("enrol", opened), count("promote", long), count("retag", opened)
    replaced = count("replace", F.col("foreign"))
    sizes = {
        "D": (F.lit(0), count("discharge", managed), count("discharge", managed * F.col("left"))),
        "I": (enrolled, F.lit(0), enrolled),
        "U": (promoted, count("escalate", F.col("risk_i")), count("log_escalation", long) + promoted),
        "A": (retagged, replaced, replaced + retagged),
    }
    row = decided.agg(*[value.alias(f"{phase}{i}") for phase, values in sizes.items() for i, value in enumerate(values)]).first()
    return {phase: tuple(int(row[f"{phase}{i}"]) for i in range(3)) for phase in sizes}


def removed(policy: Policy) -> Column:
    """Whether a tag goes, given its category and the decisions for its patient."""
    risk = F.col("category") == F.lit(policy.risk_category)
    managed = F.col("category").isin(*policy.managed)
    gone = (managed & F.col("discharge")) | (risk & F.col("escalate")) | (is_foreign(policy) & F.col("replace"))
    return F.coalesce(gone, F.lit(False))
