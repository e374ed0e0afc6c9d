"""Two versions of the tagging rules, replayed over the same nights."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staywatch.model import Policy
from staywatch.plans.job import backfill, days_between
from staywatch.plans.store import TagStore


def compare_rules(
    encounters: DataFrame,
    tags: DataFrame,
    first_day: dt.date,
    last_day: dt.date,
    present: tuple[Policy, TagStore],
    corrected: tuple[Policy, TagStore],
) -> DataFrame:
    """Replay both rules from the same tags; the days, patients and categories on which their tags differ.

    Each rule carries its own tags from night to night in its own store, so the
    comparison can be stopped and taken up again like a backfill.  The two replays
    run side by side, so that one works while the other plans its next step.
    Tags are counted per patient and category; tags without a category are left out.
    """

    @inheritable_thread_target(encounters.sparkSession)
    def replay(rule: tuple[Policy, TagStore]) -> None:
        policy, store = rule
        backfill(encounters, tags, first_day, last_day, store, policy)

    with ThreadPoolExecutor(2) as replays:
        list(replays.map(replay, (present, corrected)))
    held = [
        store.read_tags(day).select(F.lit(day).alias("day"), "patient_id", "category", F.lit(is_present).alias("is_present"))
        for is_present, (_, store) in ((True, present), (False, corrected))
        for day in days_between(first_day, last_day)
    ]
    return (
        reduce(DataFrame.unionByName, held)
        .where("category is not null")
        .groupBy("day", "patient_id", "category")
        .agg(F.count_if("is_present").alias("present"), F.count_if(~F.col("is_present")).alias("corrected"))
        .where("present != corrected")
    )
