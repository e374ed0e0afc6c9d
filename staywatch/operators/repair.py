"""Tags brought in line with the stays patients have now."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staywatch.functions import is_managed
from staywatch.model import Policy
from staywatch.operators.steps import open_stays_aged
from staywatch.session import cut_lineage


def due_categories(stays: DataFrame, as_of: str | dt.datetime, policy: Policy) -> DataFrame:
    """The category that each patient's longest open stay earns; patients without one are absent."""
    opened = open_stays_aged(stays, as_of, policy.risk_days).groupBy("patient_id").agg(F.max("age").alias("age"))
    earned = F.when(F.col("age") >= policy.long_days, policy.long_category).otherwise(policy.risk_category)
    return opened.select("patient_id", earned.cast("int").alias("due"))


def managed_tag_repair(stays: DataFrame, tags: DataFrame, as_of: str | dt.datetime, policy: Policy) -> DataFrame:
    """The changes after which each patient holds exactly the managed tag that is due.

    ``removed`` tags are ``not_due``, of the ``wrong_tier``, or a ``duplicate``
    of one with a lower key; an ``added`` one was ``missing``.  Applied to the
    tags, they leave nothing to repair.  Patients' due categories, with the tag
    to keep, are checkpointed, so that the join can split a patient with very
    many tags.
    """
    managed = tags.where(is_managed(policy)).select("patient_id", "tag_id", "category")
    first = managed.groupBy("patient_id", F.col("category").alias("due")).agg(F.min("tag_id").alias("kept"))
    wanted = cut_lineage(due_categories(stays, as_of, policy).join(first, ["patient_id", "due"], "left"))
    reason = (
        F.when(F.col("due").isNull(), F.lit("not_due"))
        .when(F.col("category") != F.col("due"), F.lit("wrong_tier"))
        .when(F.col("tag_id") > F.col("kept"), F.lit("duplicate"))
    )
    removed = managed.join(wanted, "patient_id", "left").select(
        "patient_id", "tag_id", "category", F.lit("removed").alias("change"), reason.alias("reason")
    )
    added = wanted.where("kept is null").select(
        "patient_id",
        F.lit(None).cast("long").alias("tag_id"),
        F.col("due").alias("category"),
        F.lit("added").alias("change"),
        F.lit("missing").alias("reason"),
    )
    return removed.where("reason is not null").unionByName(added)
