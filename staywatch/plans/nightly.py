"""The nightly run: census once, then the phases D, I, U, A it allows.

The run instant is fixed once per run.  Stays and tags are counted per patient
(``operators.patients``); from these counts come the census, the gates, what
every phase does and the report.  The tags are read once more to drop those that
go, and the current stays to find those that earn a tag or log an event.  The
patients' counts and the run's events are checkpointed to the shared folder, so
that a lost executor costs no more than the step it was in.  Only the census and
a few sums reach Spark's driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staywatch.functions import (
    age_days,
    aged,
    as_of_column,
    is_foreign,
    is_open,
    left_yesterday,
    parse_instant,
    run_instant,
    tier,
)
from staywatch.model import PHASES, REPORT, Policy, RunResult
from staywatch.operators.census import inpatient_stays
from staywatch.operators.keys import assign_ids, each_repeat, high_water
from staywatch.operators.patients import census_of, decisions, patient_states, phase_sizes, removed
from staywatch.operators.steps import TAG_COLUMNS
from staywatch.session import cut_lineage


def nightly_run(
    encounters: DataFrame,
    tags: DataFrame,
    as_of: str | dt.datetime | None = None,
    policy: Policy = Policy(),
    tag_high_water: int | None = None,
    audit_high_water: int = 0,
    history: DataFrame | None = None,
) -> RunResult:
    """Run the tagging job once at ``as_of`` (default: the clock, read once).

    ``encounters`` may hold any stay types; only the policy's inpatient type
    is used.  New tag keys continue after ``tag_high_water`` (default: the
    largest key in ``tags``) and audit keys after ``audit_high_water``.
    ``history`` may give the stays that escalation looks at for its removals,
    when ``encounters`` lacks those that ended long ago.
    """
    spark = encounters.sparkSession
    as_of = run_instant(spark) if as_of is None else parse_instant(as_of)
    stays, tags = inpatient_stays(encounters, policy), tags.select(*TAG_COLUMNS)
    states = cut_lineage(patient_states(stays, tags, as_of, policy, history))
    census = census_of(states)
    runs = {phase: not policy.gated or phase in census for phase in PHASES}
    decided = decisions(states, runs)
    sizes = phase_sizes(decided)
    if tag_high_water is None:
        tag_high_water = high_water(tags, "tag_id")

    marked = tags.join(decided.select("patient_id", "discharge", "escalate", "replace"), "patient_id", "left")
    kept = marked.where(~removed(policy)).select(*TAG_COLUMNS)
    events = cut_lineage(_events(stays, tags, decided, as_of, policy))
    granted = events.where("granted").select("patient_id", "category", "stay_id", "step")
    granted = assign_ids(granted, ["patient_id", "stay_id"], tag_high_water, "tag_id", policy.id_buckets, major="step")
    audit_order = ["patient_id", "stay_id", "tag_id", "category"]
    audit = assign_ids(events, audit_order, audit_high_water, "audit_id", policy.id_buckets, "step", "repeats").select(
        "audit_id",
        "patient_id",
        "category",
        "event",
        "occurred_at",
        F.lit(policy.actor).alias("actor"),
        F.lit(as_of.date()).alias("run_date"),
        "repeats",
    )
    report = [(phase, runs[phase], census.get(phase, 0) if runs[phase] else 0, *sizes[phase]) for phase in PHASES]
    return RunResult(
        kept.unionByName(granted.select(*TAG_COLUMNS)),
        each_repeat(audit, "audit_id"),
        spark.createDataFrame(report, REPORT),
        list(census.items()),
        tag_high_water + events.where("granted").count(),
        audit_high_water + sum(size[2] for size in sizes.values()),
        audit,
    )


def _events(stays: DataFrame, tags: DataFrame, decided: DataFrame, as_of, policy: Policy) -> DataFrame:
    """Every event of the run without its key, numbered by step; ``granted`` if it leaves a new tag.

    A discharge removes all managed tags of its patient, so its events are
    counted in ``repeats`` and never paired with the tags.
    """
    risk, long = (F.lit(category).cast("int") for category in (policy.risk_category, policy.long_category))
    is_long, earned = F.col("age") >= F.lit(policy.long_days), tier(F.col("age"), policy)
    now, one = as_of_column(as_of), F.lit(1).cast("long")

    def event(when, step, name, category, granted=F.lit(False), at=now, repeats=one):
        values = {"step": F.lit(step), "event": F.lit(name), "category": category, "granted": granted}
        values |= {"occurred_at": at, "repeats": repeats}
        return F.when(when, F.struct(*[value.alias(key) for key, value in values.items()]))

    opened = F.col("opened_stay")
    removal = lambda category, held: event(
        ~opened & F.col("discharge") & (held > 0), 1, "EXC", category, at=F.col("discharged_at"), repeats=held
    )
    of_stay = F.array_compact(
        F.array(
            removal(risk, F.col("risk")),
            removal(long, F.col("long")),
            event(opened & F.col("enrol"), 2, "INC", earned, is_long | ~F.col("escalate")),
            event(opened & F.col("log_escalation") & is_long, 3, "EXC", risk),
            event(opened & F.col("promote") & is_long, 4, "INC", long, F.lit(True)),
            event(opened & F.col("retag"), 6, "INC", earned, F.lit(True)),
        )
    )
    current = stays.where((is_open() & aged(as_of, policy.risk_days)) | left_yesterday(as_of)).select(
        "patient_id", "stay_id", "discharged_at", is_open().alias("opened_stay"), age_days("admitted_at", as_of).alias("age")
    )
    nothing = F.lit(None).cast("long")
    of_stays = current.join(decided, "patient_id").select("patient_id", "stay_id", nothing.alias("tag_id"), F.inline(of_stay))
    replaced = event(F.lit(True), 5, "EXC", F.col("category"))
    foreign = tags.where(is_foreign(policy)).join(decided.where("replace").select("patient_id"), "patient_id", "left_semi")
    foreign = foreign.select("patient_id", nothing.alias("stay_id"), "tag_id", F.inline(F.array(replaced)))
    return of_stays.unionByName(foreign)
