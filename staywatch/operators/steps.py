"""The nine steps of the nightly run and the three phases built from them.

Each step takes inpatient ``stays``, the ``tags`` as the previous step left
them, the run instant and the policy.  Adaptive execution can split a patient with very
many rows only if no aggregate stands between the shuffle and the join.  So where
tags are kept or dropped by their patient's stays, the distinct patients are
checkpointed before the join; where stays are, they are joined with the tags
as they are, as semi and anti joins never fan out.  Removal steps use an anti
join with the category test in the join condition, which keeps null-category tags.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staywatch.functions import age_days, aged, as_of_column, is_foreign, is_managed, is_open, left_yesterday, tier
from staywatch.model import Policy
from staywatch.session import cut_lineage

TAG_COLUMNS = ["tag_id", "patient_id", "category"]


def _patients(df: DataFrame) -> DataFrame:
    return cut_lineage(df.select("patient_id").distinct())


def _remove(tags: DataFrame, patients: DataFrame, condition) -> DataFrame:
    """Tags meeting ``condition`` whose patient is in ``patients`` are dropped.

    Every column of ``tags`` is kept, so callers may carry bookkeeping
    columns alongside the tag.
    """
    t = tags.alias("t")
    k = patients.alias("k")
    kept = t.join(k, (F.col("t.patient_id") == F.col("k.patient_id")) & condition("t"), "left_anti")
    return kept.select(*[F.col(f"t.{c}").alias(c) for c in tags.columns])


def _category_in(values):
    return lambda alias: F.col(f"{alias}.category").isin(*values)


def _foreign(policy: Policy):
    return lambda alias: F.col(f"{alias}.category").isNotNull() & ~F.col(f"{alias}.category").isin(*policy.managed)


# -- selections of stays -----------------------------------------------------


def stays_left_yesterday(stays: DataFrame, as_of: str | dt.datetime) -> DataFrame:
    """Stays whose discharge day is the day before the run; no age test."""
    return stays.where(left_yesterday(as_of)).select("stay_id", "patient_id", "discharge_date", "discharged_at")


def open_stays_aged(stays: DataFrame, as_of: str | dt.datetime, days: int) -> DataFrame:
    """Open stays whose rounded age is at least ``days``, with the age."""
    return stays.where(is_open() & aged(as_of, days)).select(
        "stay_id", "patient_id", age_days("admitted_at", as_of).alias("age")
    )


def stays_aged(stays: DataFrame, as_of: str | dt.datetime, days: int, open_only: bool = False) -> DataFrame:
    """Stays aged at least ``days``, open or closed unless ``open_only``."""
    cond = aged(as_of, days)
    if open_only:
        cond = cond & is_open()
    return stays.where(cond).select("stay_id", "patient_id")


# -- phase D: discharge --------------------------------------------------------


def discharge_events(stays: DataFrame, tags: DataFrame, as_of: str | dt.datetime, policy: Policy) -> DataFrame:
    """One removal per (stay left yesterday, managed tag of its patient), at the discharge."""
    left = stays_left_yesterday(stays, as_of)
    managed = tags.where(is_managed(policy)).select(*TAG_COLUMNS)
    return left.join(managed, "patient_id").select(
        "stay_id",
        "tag_id",
        "patient_id",
        "category",
        F.lit("EXC").alias("event"),
        F.col("discharged_at").alias("occurred_at"),
    )


def managed_tags_left_yesterday(stays: DataFrame, tags: DataFrame, as_of: str | dt.datetime, policy: Policy) -> DataFrame:
    """Managed tags of patients with a stay discharged yesterday (what D removes)."""
    return tags.where(is_managed(policy)).join(_patients(stays_left_yesterday(stays, as_of)), "patient_id", "left_semi").select(*TAG_COLUMNS)


def discharge_untag(stays: DataFrame, tags: DataFrame, as_of: str | dt.datetime, policy: Policy) -> DataFrame:
    """Tags after removing managed tags of patients discharged yesterday."""
    return _remove(tags, _patients(stays_left_yesterday(stays, as_of)), _category_in(policy.managed))


# -- phase I: enrol ------------------------------------------------------------


def enrol_grant(stays: DataFrame, tags: DataFrame, as_of: str | dt.datetime, policy: Policy) -> DataFrame:
    """One tiered tag per open stay past the risk threshold whose patient has no tag row."""
    candidates = open_stays_aged(stays, as_of, policy.risk_days)
    return candidates.join(tags.select("patient_id"), "patient_id", "left_anti").select(
        "stay_id", "patient_id", tier(F.col("age"), policy).alias("category")
    )


# -- phase U: escalate ---------------------------------------------------------


def escalate_events(stays: DataFrame, tags: DataFrame, as_of: str | dt.datetime, policy: Policy) -> DataFrame:
    """One removal of the risk tag per open long-stay stay whose patient holds it."""
    holders = tags.where(F.col("category") == F.lit(policy.risk_category)).select("patient_id")
    return (
        open_stays_aged(stays, as_of, policy.long_days)
        .join(holders, "patient_id", "left_semi")
        .select(
            "stay_id",
            "patient_id",
            F.lit(policy.risk_category).cast("int").alias("category"),
            F.lit("EXC").alias("event"),
            as_of_column(as_of).alias("occurred_at"),
        )
    )


def risk_tags_with_long_stay(
    stays: DataFrame, tags: DataFrame, as_of: str | dt.datetime, policy: Policy, open_only: bool = False
) -> DataFrame:
    """Risk tags of patients with a stay past the long-stay threshold (what U removes)."""
    reached = _patients(stays_aged(stays, as_of, policy.long_days, open_only))
    return tags.where(F.col("category") == F.lit(policy.risk_category)).join(reached, "patient_id", "left_semi").select(*TAG_COLUMNS)


def unaudited_risk_removals(stays: DataFrame, tags: DataFrame, as_of: str | dt.datetime, policy: Policy) -> DataFrame:
    """Risk tags removed at escalation only because of a closed stay, so without an event."""
    reached = stays.where(aged(as_of, policy.long_days)).groupBy("patient_id").agg(F.max(is_open()).alias("opened"))
    risk = tags.where(F.col("category") == F.lit(policy.risk_category))
    return risk.join(_patients(reached.where("not opened")), "patient_id", "left_semi").select(*TAG_COLUMNS)


def escalate_untag(
    stays: DataFrame, tags: DataFrame, as_of: str | dt.datetime, policy: Policy, open_only: bool | None = None
) -> DataFrame:
    """Tags after dropping risk tags of patients with a stay past the long-stay threshold.

    By default any stay counts, open or closed; ``open_only`` (or the
    policy's ``escalate_open_only``) restricts it to open stays.
    """
    if open_only is None:
        open_only = policy.escalate_open_only
    reached = _patients(stays_aged(stays, as_of, policy.long_days, open_only))
    return _remove(tags, reached, _category_in([policy.risk_category]))


def escalate_grant(stays: DataFrame, tags: DataFrame, as_of: str | dt.datetime, policy: Policy) -> DataFrame:
    """One long-stay tag per open long-stay stay whose patient lacks one."""
    holders = tags.where(F.col("category") == F.lit(policy.long_category)).select("patient_id")
    return (
        open_stays_aged(stays, as_of, policy.long_days)
        .join(holders, "patient_id", "left_anti")
        .select("stay_id", "patient_id", F.lit(policy.long_category).cast("int").alias("category"))
    )


# -- phase A: replace ----------------------------------------------------------


def replace_events(stays: DataFrame, tags: DataFrame, as_of: str | dt.datetime, policy: Policy) -> DataFrame:
    """One removal per foreign tag of a patient with an open stay past the risk threshold."""
    reached = _patients(open_stays_aged(stays, as_of, policy.risk_days))
    return (
        tags.where(is_foreign(policy))
        .join(reached, "patient_id", "left_semi")
        .select(
            "tag_id",
            "patient_id",
            "category",
            F.lit("EXC").alias("event"),
            as_of_column(as_of).alias("occurred_at"),
        )
    )


def replace_untag(stays: DataFrame, tags: DataFrame, as_of: str | dt.datetime, policy: Policy) -> DataFrame:
    """Tags after dropping foreign tags of patients with an open stay past the risk threshold."""
    reached = _patients(open_stays_aged(stays, as_of, policy.risk_days))
    return _remove(tags, reached, _foreign(policy))


def replace_grant(stays: DataFrame, tags: DataFrame, as_of: str | dt.datetime, policy: Policy) -> DataFrame:
    """One tiered tag per open stay past the risk threshold whose patient holds no managed tag."""
    holders = tags.where(is_managed(policy)).select("patient_id")
    return (
        open_stays_aged(stays, as_of, policy.risk_days)
        .join(holders, "patient_id", "left_anti")
        .select("stay_id", "patient_id", tier(F.col("age"), policy).alias("category"))
    )


# -- phases --------------------------------------------------------------------


@dataclass
class PhaseChange:
    """What one phase does.

    ``kept`` are the input tags minus the phase's removals; ``grants`` are new
    tag rows without keys (stay_id, patient_id, category), computed on ``kept``.
    """

    kept: DataFrame
    grants: DataFrame | None


def discharge_phase(stays, tags, as_of, policy) -> PhaseChange:
    """The managed tags of yesterday's discharges dropped."""
    return PhaseChange(discharge_untag(stays, tags, as_of, policy), None)


def enrol_phase(stays, tags, as_of, policy) -> PhaseChange:
    """Tiered tags for untagged patients; nothing is removed."""
    return PhaseChange(tags, enrol_grant(stays, tags, as_of, policy))


def escalate_phase(stays, tags, as_of, policy) -> PhaseChange:
    """Risk tags removed, then long-stay tags granted on the reduced tags."""
    kept = escalate_untag(stays, tags, as_of, policy)
    return PhaseChange(kept, escalate_grant(stays, kept, as_of, policy))


def replace_phase(stays, tags, as_of, policy) -> PhaseChange:
    """Foreign tags removed, then tiered tags granted on the reduced tags."""
    kept = replace_untag(stays, tags, as_of, policy)
    return PhaseChange(kept, replace_grant(stays, kept, as_of, policy))


PHASE_STEPS = {
    "D": discharge_phase,
    "I": enrol_phase,
    "U": escalate_phase,
    "A": replace_phase,
}
