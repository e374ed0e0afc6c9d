"""Encounters as they stood at a past instant, for replaying past runs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staywatch.functions import as_of_column, discharge_instant
from staywatch.model import STAYS


def masked_stays_as_of(encounters: DataFrame, at: str | dt.datetime) -> DataFrame:
    """Drop admissions after ``at`` and blank discharges that happened after it.

    The discharge instant is ``discharged_at``, else midnight of
    ``discharge_date``; when it lies after ``at`` both discharge columns are
    nulled, otherwise both are kept as they are.
    """
    t = as_of_column(at)
    later = F.coalesce(discharge_instant() > t, F.lit(False))
    return encounters.where(F.col("admitted_at").isNotNull() & (F.col("admitted_at") <= t)).select(
        "stay_id",
        "patient_id",
        "stay_type",
        "admitted_at",
        F.when(~later, F.col("discharge_date")).alias("discharge_date"),
        F.when(~later, F.col("discharged_at")).alias("discharged_at"),
    ).select(*[f.name for f in STAYS.fields])
