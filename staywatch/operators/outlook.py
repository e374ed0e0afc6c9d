"""The chance of current inpatients to become long stays."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staywatch.functions import age_days, aged, as_of_column, discharge_instant, is_inpatient
from staywatch.functions.time import SECONDS_PER_DAY, seconds_until_age
from staywatch.model import Policy
from staywatch.operators.history import masked_stays_as_of
from staywatch.session import cut_lineage


def long_stay_risk_scores(
    encounters: DataFrame, as_of: str | dt.datetime, policy: Policy, weight: float = 20.0
) -> DataFrame:
    """Each current inpatient stay below the long-stay age with its chance to reach it.

    The chance is the share that reached the long-stay age among earlier stays that
    lasted as long as this one has.  The patient's own stays count fully and those of
    everybody as ``weight`` stays more, so that a patient with a long history is
    judged by it and a new one like all others.  Only what was known at ``as_of`` is
    used, and of past stays only those that began long enough ago to tell.

    Past stays are summed up to one row per patient, which is checkpointed, so that
    the join can split a patient with very many stays.
    """
    limit = policy.long_days
    stays = masked_stays_as_of(encounters, as_of).where(is_inpatient(policy))
    lasted = F.timestamp_diff("SECOND", F.col("admitted_at"), F.coalesce(discharge_instant(), as_of_column(as_of)))
    marks = [*(days * SECONDS_PER_DAY for days in range(limit)), seconds_until_age(limit)]
    past = cut_lineage(
        stays.where(aged(as_of, limit))
        .groupBy("patient_id")
        .agg(F.array(*[F.count_if(lasted >= F.lit(mark)) for mark in marks]).alias("reached"))
    )
    total = past.agg(*[F.coalesce(F.sum(F.get("reached", F.lit(i))), F.lit(0)) for i in range(limit + 1)]).first()
    usual = F.array(*[F.lit(total[limit] / total[days] if total[days] else 0.0) for days in range(limit)])

    age = age_days("admitted_at", as_of)
    current = stays.where("discharge_date is null and discharged_at is null").select("stay_id", "patient_id", age.alias("age"))
    own = lambda position: F.coalesce(F.get("reached", position), F.lit(0))
    chance = (own(F.lit(limit)) + F.lit(weight) * F.get(usual, F.col("age"))) / (own(F.col("age")) + F.lit(weight))
    return current.where(F.col("age") < limit).join(past, "patient_id", "left").select(
        "stay_id", "patient_id", "age", chance.alias("probability")
    )
