"""Ready-to-run jobs: each reads the tables in a folder and returns a DataFrame.

Every function takes ``(spark, folder)`` where ``folder`` holds the tables as
``<name>.parquet`` (encounters, encounter_changes, patient_tags, tag_log,
categories, run_history), and uses the standard parameters: run instant
2024-07-01 00:15:00, thresholds 15 and 30 days, categories 46 and 47.  Jobs
that write (nightly runs, backfill, ingest, streams) put their output in a
new folder under the session's shared checkpoint folder and return what
they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from staywatch.model import DEFAULT_AS_OF, Policy
from staywatch.operators import approx, census, changes, episodes, history, outlook, reports, runs, steps, taglog, timelines
from staywatch.operators.keys import assign_ids, high_water
from staywatch.plans import comparison, export, job, nights, repair
from staywatch.plans.store import TagStore
from staywatch.session import cut_lineage, workspace
from staywatch.sources import ingest, tables
from staywatch.streaming.changes import (
    AlertLog,
    OpenStayCounts,
    VersionedEncounters,
    census_at_clock,
    dedupe_change_stream,
    feed_at,
    merge_change_stream,
    threshold_alerts,
)
from staywatch.streaming.live_tags import LiveTags
from staywatch.streaming.versions import CommittedVersions

POLICY = Policy()
AS_OF = DEFAULT_AS_OF


def _stays(spark: SparkSession, folder: str) -> DataFrame:
    return census.inpatient_stays(tables.read_encounters(spark, folder), POLICY)


def _tags(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_tags(spark, folder)


# -- stays and the census ------------------------------------------------------


def stay_age(spark, folder):
    """Elapsed days and rounded age of every encounter at the run instant; the measure behind every threshold."""
    return reports.stay_age(tables.read_encounters(spark, folder), AS_OF)


def long_stay_cohort(spark, folder):
    """Inpatient stays the run considers: past the risk threshold, open or discharged yesterday."""
    return reports.long_stay_cohort(_stays(spark, folder), AS_OF, POLICY)


def stay_tier(spark, folder):
    """Tier (risk or long stay) each open inpatient stay past the risk threshold earns."""
    return reports.stay_tier(_stays(spark, folder), AS_OF, POLICY)


def left_yesterday_stays(spark, folder):
    """Inpatient stays discharged the day before the run, whose patients' managed tags are cleared."""
    return reports.left_yesterday_stays(_stays(spark, folder), AS_OF)


def tier_crossing_times(spark, folder):
    """Instants each inpatient stay reached the risk and long-stay ages while still admitted."""
    return reports.tier_crossing_times(_stays(spark, folder), AS_OF, POLICY)


def pending_action_census(spark, folder):
    """Pending actions before the run: (stay, tag) pairs counted per enrol/escalate/discharge/replace/nothing."""
    return census.pending_action_census(_stays(spark, folder), _tags(spark, folder), AS_OF, POLICY)


def census_summary_line(spark, folder):
    """The census as one log line of 'action: n. ' items."""
    return census.census_summary_line(pending_action_census(spark, folder))


def phase_gates(spark, folder):
    """Which of the four phases the census opens, with their planned counts."""
    return census.phase_gates(pending_action_census(spark, folder))


def stay_tag_actions(spark, folder):
    """Every cohort stay with every tag of its patient and the pair's pending action."""
    return census.stay_tag_actions(_stays(spark, folder), _tags(spark, folder), AS_OF, POLICY)


# -- the nine steps --------------------------------------------------------------


def discharge_events(spark, folder):
    """Removal events for managed tags of patients discharged yesterday, timed at the discharge."""
    return steps.discharge_events(_stays(spark, folder), _tags(spark, folder), AS_OF, POLICY)


def discharge_untag(spark, folder):
    """Tags after removing managed tags of patients discharged yesterday; the removal events are written."""
    stays, tags = _stays(spark, folder), _tags(spark, folder)
    steps.discharge_events(stays, tags, AS_OF, POLICY).write.parquet(f"{workspace(spark, 'discharge-untag')}/events")
    return steps.discharge_untag(stays, tags, AS_OF, POLICY)


def managed_tags_left_yesterday(spark, folder):
    """Managed tags due for removal because their patient was discharged yesterday."""
    return steps.managed_tags_left_yesterday(_stays(spark, folder), _tags(spark, folder), AS_OF, POLICY)


def enrol_grant(spark, folder):
    """New tiered tags for untagged patients, one per open stay past the risk threshold."""
    return steps.enrol_grant(_stays(spark, folder), _tags(spark, folder), AS_OF, POLICY)


def escalate_events(spark, folder):
    """Risk-tag removal events for open stays that reached the long-stay threshold."""
    return steps.escalate_events(_stays(spark, folder), _tags(spark, folder), AS_OF, POLICY)


def escalate_untag(spark, folder):
    """Tags after dropping risk tags of patients with any stay, open or closed, past the long-stay threshold."""
    return steps.escalate_untag(_stays(spark, folder), _tags(spark, folder), AS_OF, POLICY, open_only=False)


def escalate_untag_open_only(spark, folder):
    """Tags after dropping risk tags only for patients with an open long stay (the corrected rule)."""
    return steps.escalate_untag(_stays(spark, folder), _tags(spark, folder), AS_OF, POLICY, open_only=True)


def risk_tags_with_long_stay(spark, folder):
    """Risk tags the escalation removes."""
    return steps.risk_tags_with_long_stay(_stays(spark, folder), _tags(spark, folder), AS_OF, POLICY)


def unaudited_risk_removals(spark, folder):
    """Risk tags the escalation removes without an event, because only a closed stay qualifies."""
    return steps.unaudited_risk_removals(_stays(spark, folder), _tags(spark, folder), AS_OF, POLICY)


def escalate_grant(spark, folder):
    """New long-stay tags, one per open long stay whose patient lacks one."""
    return steps.escalate_grant(_stays(spark, folder), _tags(spark, folder), AS_OF, POLICY)


def replace_events(spark, folder):
    """Removal events for other processes' tags of patients with an open stay past the risk threshold."""
    return steps.replace_events(_stays(spark, folder), _tags(spark, folder), AS_OF, POLICY)


def replace_untag(spark, folder):
    """Tags after removing other processes' tags of patients with an open stay past the risk threshold."""
    return steps.replace_untag(_stays(spark, folder), _tags(spark, folder), AS_OF, POLICY)


def replace_grant(spark, folder):
    """New tiered tags for open stays whose patient holds no managed tag."""
    return steps.replace_grant(_stays(spark, folder), _tags(spark, folder), AS_OF, POLICY)


def new_tag_ids(spark, folder):
    """Enrol grants keyed after the largest existing tag key."""
    tags = _tags(spark, folder)
    grants = steps.enrol_grant(_stays(spark, folder), tags, AS_OF, POLICY)
    return assign_ids(grants, ["patient_id", "stay_id"], high_water(tags, "tag_id"), "tag_id", POLICY.id_buckets)


def _phase_tags(spark, folder, phase):
    tags = _tags(spark, folder)
    stays = _stays(spark, folder)
    change = steps.PHASE_STEPS[phase](stays, tags, AS_OF, POLICY)
    if change.grants is None:
        return change.kept
    granted = assign_ids(change.grants, ["patient_id", "stay_id"], high_water(tags, "tag_id"), "tag_id", POLICY.id_buckets)
    return change.kept.unionByName(granted.select(*steps.TAG_COLUMNS))


def enrol_phase(spark, folder):
    """Tags after the enrol phase, new tags keyed after the largest existing key."""
    return _phase_tags(spark, folder, "I")


def escalate_phase(spark, folder):
    """Tags after the escalate phase, new tags keyed after the largest existing key."""
    return _phase_tags(spark, folder, "U")


def replace_phase(spark, folder):
    """Tags after the replace phase, new tags keyed after the largest existing key."""
    return _phase_tags(spark, folder, "A")


# -- nightly runs ------------------------------------------------------------------


def _run(spark, folder, policy: Policy, name: str):
    store = TagStore(spark, workspace(spark, name))
    audit_hw = high_water(tables.read_tag_log(spark, folder), "audit_id")
    return job.run_and_write(
        tables.read_encounters(spark, folder), _tags(spark, folder), AS_OF, store, policy, audit_high_water=audit_hw
    )


def nightly_tag_run(spark, folder):
    """The gated nightly run, written to a new run folder; returns the tags after it."""
    return _run(spark, folder, POLICY, "nightly").tags


def nightly_tag_run_ungated(spark, folder):
    """The nightly run with every phase forced on; returns the tags after it."""
    return _run(spark, folder, Policy(gated=False), "nightly-ungated").tags


def nightly_tag_run_open_only_escalation(spark, folder):
    """The nightly run with the corrected escalation rule; returns the tags after it."""
    return _run(spark, folder, Policy(escalate_open_only=True), "nightly-open-only").tags


def nightly_run_audit(spark, folder):
    """Audit rows the gated nightly run appends."""
    return _run(spark, folder, POLICY, "nightly-audit").audit


def nightly_run_report(spark, folder):
    """Per-phase report of the gated nightly run: gate, planned, added, removed, audit rows."""
    return _run(spark, folder, POLICY, "nightly-report").report


def tag_staging_export(spark, folder):
    """Tags removed and added by the nightly run, as the staging tables receive them."""
    return export.tag_changes(_tags(spark, folder), _run(spark, folder, POLICY, "nightly-export").tags)


BACKFILL_FIRST = dt.date(2024, 6, 24)
BACKFILL_LAST = dt.date(2024, 7, 1)


def tag_backfill(spark, folder):
    """Replay the nightly run from 2024-06-24 to 2024-07-01 on masked encounters; returns the final tags."""
    store = TagStore(spark, workspace(spark, "backfill"))
    audit_hw = high_water(tables.read_tag_log(spark, folder), "audit_id")
    return job.backfill(
        tables.read_encounters(spark, folder), _tags(spark, folder), BACKFILL_FIRST, BACKFILL_LAST, store, POLICY,
        audit_high_water=audit_hw,
    )


def backfill_run_reports(spark, folder):
    """Per-day run reports of the backfill: how the census and the changes evolve day by day."""
    store = TagStore(spark, workspace(spark, "backfill-reports"))
    audit_hw = high_water(tables.read_tag_log(spark, folder), "audit_id")
    job.backfill(
        tables.read_encounters(spark, folder), _tags(spark, folder), BACKFILL_FIRST, BACKFILL_LAST, store, POLICY,
        audit_high_water=audit_hw,
    )
    return store.read_reports()


def consecutive_nightly_runs(spark, folder):
    """The nights from 2024-07-01 to 2024-07-08 as scheduled: each takes in the changes received since the last and its tags."""
    return nights.run_nights(
        tables.read_encounters(spark, folder),
        tables.read_encounter_changes(spark, folder),
        _tags(spark, folder),
        dt.date(2024, 7, 1),
        dt.date(2024, 7, 8),
        TagStore(spark, workspace(spark, "nights")),
        POLICY,
        audit_high_water=high_water(tables.read_tag_log(spark, folder), "audit_id"),
    )


def legacy_run_comparison(spark, folder):
    """Tag events from 2024-06-24 to 2024-06-30 on which a replay of these days and the log disagree."""
    encounters, tag_log = tables.read_encounters(spark, folder), tables.read_tag_log(spark, folder)
    store = TagStore(spark, workspace(spark, "legacy-comparison"))
    job.backfill(encounters, taglog.tags_from_log(tag_log, BACKFILL_FIRST), BACKFILL_FIRST, BACKFILL_LAST, store, POLICY)
    return taglog.event_differences(store.read_audit_groups(), tag_log, BACKFILL_FIRST, BACKFILL_LAST - dt.timedelta(days=1))


def rule_change_comparison(spark, folder):
    """Patients whose tags would differ from 2024-06-24 to 2024-07-01 under the corrected rules: no gates, escalation by open stays."""
    corrected = Policy(gated=False, escalate_open_only=True)
    return comparison.compare_rules(
        tables.read_encounters(spark, folder),
        _tags(spark, folder),
        BACKFILL_FIRST,
        BACKFILL_LAST,
        (POLICY, TagStore(spark, workspace(spark, "rules-present"))),
        (corrected, TagStore(spark, workspace(spark, "rules-corrected"))),
    )


def masked_stays_as_of(spark, folder):
    """Encounters as they stood at 2024-06-15 00:15:00, for replaying a past run."""
    return history.masked_stays_as_of(tables.read_encounters(spark, folder), dt.datetime(2024, 6, 15, 0, 15))


def encounter_version_history(spark, folder):
    """Every recorded version of each encounter with the period it was valid, written as a table."""
    history = changes.version_history(tables.read_encounters(spark, folder), tables.read_encounter_changes(spark, folder))
    path = workspace(spark, "encounter-history")
    history.write.parquet(path)
    return spark.read.schema(history.schema).parquet(path)


def managed_tag_repair(spark, folder):
    """Changes that bring all risk and long-stay tags in line with current stays; the repaired tags are written."""
    audit_hw = high_water(tables.read_tag_log(spark, folder), "audit_id")
    target = workspace(spark, "tag-repair")
    return repair.repair_tags(tables.read_encounters(spark, folder), _tags(spark, folder), AS_OF, target, POLICY, audit_hw)


# -- episodes and the outlook -----------------------------------------------------------


def inpatient_episodes(spark, folder):
    """Inpatient stays joined into episodes where they overlap or follow within a day."""
    return episodes.inpatient_episodes(_stays(spark, folder), AS_OF)


def long_stay_forecast(spark, folder):
    """Current inpatients expected to reach the long-stay age on each of the next 31 days."""
    return episodes.long_stay_forecast(_stays(spark, folder), AS_OF, POLICY)


def long_stay_risk_scores(spark, folder):
    """Each inpatient's chance at 2024-06-01 00:15:00 to become a long stay, learned from the stays before."""
    return outlook.long_stay_risk_scores(tables.read_encounters(spark, folder), dt.datetime(2024, 6, 1, 0, 15), POLICY)


# -- nights in retrospect ---------------------------------------------------------------


def threshold_sweep(spark, folder):
    """Stays in both tiers per night from 2023-07-01 to 2024-06-30, for every pair of thresholds up to 60 days."""
    return timelines.threshold_sweep(_stays(spark, folder), dt.date(2023, 7, 1), dt.date(2024, 6, 30))


def tag_accuracy_history(spark, folder):
    """Per month from July 2022 to June 2024, nights of patients on which a managed tag was due, held, or both."""
    days = dt.date(2022, 7, 1), dt.date(2024, 6, 30)
    return timelines.tag_accuracy_history(_stays(spark, folder), tables.read_tag_log(spark, folder), *days, POLICY)


def late_data_tag_errors(spark, folder):
    """Nights from 2024-07-01 to 2024-07-08 and patients whose due tag was wrong because changes came late."""
    encounters, changed = tables.read_encounters(spark, folder), tables.read_encounter_changes(spark, folder)
    return timelines.late_data_tag_errors(encounters, changed, dt.date(2024, 7, 1), dt.date(2024, 7, 8), POLICY)


# -- tag reports --------------------------------------------------------------------


def stranded_tags(spark, folder):
    """Managed tags no run will clear: no open stay and no discharge yesterday."""
    return reports.stranded_tags(_stays(spark, folder), _tags(spark, folder), AS_OF, POLICY)


def duplicate_tags(spark, folder):
    """Patients holding one category more than once."""
    return reports.duplicate_tags(_tags(spark, folder))


def multiple_open_stays(spark, folder):
    """Patients with two or more open inpatient stays (they get one tag per stay)."""
    return reports.multiple_open_stays(_stays(spark, folder))


def orphan_tags(spark, folder):
    """Tags whose patient has no encounter at all."""
    return reports.orphan_tags(tables.read_encounters(spark, folder), _tags(spark, folder))


def patient_stay_summary(spark, folder):
    """Worklist of patients with an open stay past the risk threshold."""
    return reports.patient_stay_summary(_stays(spark, folder), _tags(spark, folder), AS_OF, POLICY)


def category_tag_counts(spark, folder):
    """Tags and tagged patients per category, with the category's label and kind."""
    return reports.category_tag_counts(_tags(spark, folder), tables.read_categories(spark, folder))


def late_recorded_discharges(spark, folder):
    """Inpatient discharges recorded more than a day late, which can leave tags uncleared."""
    return reports.late_recorded_discharges(tables.read_encounters(spark, folder), POLICY)


def encounter_quality_profile(spark, folder):
    """Encounter rows failing each data-quality check that matters to tagging."""
    return reports.encounter_quality_profile(tables.read_encounters(spark, folder), AS_OF)


def monthly_long_stay_rate(spark, folder):
    """Share of closed inpatient stays per admission month that reached the long-stay age."""
    return reports.monthly_long_stay_rate(_stays(spark, folder), POLICY)


def daily_tier_occupancy(spark, folder):
    """Stays and patients in each tier at 00:15 of every day of June 2024."""
    return reports.daily_tier_occupancy(_stays(spark, folder), dt.date(2024, 6, 1), dt.date(2024, 6, 30), POLICY)


def open_stay_age_bands(spark, folder):
    """Open inpatient stays and patients per age band relative to the thresholds, at the run instant."""
    return reports.open_stay_age_bands(_stays(spark, folder), AS_OF, POLICY)


def risk_to_long_conversion(spark, folder):
    """Per admission month, stays that reached the risk age while admitted and the share that reached long stay."""
    return reports.risk_to_long_conversion(_stays(spark, folder), AS_OF, POLICY)


# -- approximate -----------------------------------------------------------------------


def approx_cohort_patients(spark, folder):
    """Estimated distinct patients per pending action (HyperLogLog++)."""
    return approx.approx_cohort_patients(_stays(spark, folder), _tags(spark, folder), AS_OF, POLICY)


def approx_distinct_tagged_patients(spark, folder):
    """Estimated distinct patients per tag category (HyperLogLog++)."""
    return approx.approx_distinct_tagged_patients(_tags(spark, folder))


def approx_open_age_quantiles(spark, folder):
    """Approximate median, 90th and 99th percentile of elapsed days of open stays."""
    return approx.approx_open_age_quantiles(_stays(spark, folder), AS_OF)


# -- the audit log -------------------------------------------------------------------------


def tag_log_clean(spark, folder):
    """Readable log rows written partitioned by run_date; unreadable ones to a quarantine."""
    clean, _ = taglog.write_clean_tag_log(tables.read_tag_log(spark, folder), workspace(spark, "tag-log-clean"))
    return clean


def audit_daily_counts(spark, folder):
    """Logged additions and removals per day, event and category."""
    return taglog.audit_daily_counts(tables.read_tag_log(spark, folder))


def tags_as_of_from_log(spark, folder):
    """Tags each patient held at the run instant according to the audit log."""
    return taglog.tags_as_of_from_log(tables.read_tag_log(spark, folder), AS_OF)


def tag_log_reconciliation(spark, folder):
    """Patients and categories where held tags and the log's net count disagree."""
    return taglog.tag_log_reconciliation(_tags(spark, folder), tables.read_tag_log(spark, folder))


def tag_dwell_times(spark, folder):
    """How long each logged addition lasted before the removal that closed it."""
    return taglog.tag_dwell_times(tables.read_tag_log(spark, folder))


def tag_flapping(spark, folder):
    """Tags re-added within a week of their removal, per the audit log."""
    return taglog.tag_flapping(tables.read_tag_log(spark, folder))


# -- run history ---------------------------------------------------------------------------


def run_attempt_summary(spark, folder):
    """The job's attempts per month: runs, failures, crashes and days run twice."""
    return runs.run_attempt_summary(tables.read_run_history(spark, folder))


def missed_run_days(spark, folder):
    """Days since the first run with no successful attempt."""
    return runs.missed_run_days(tables.read_run_history(spark, folder), AS_OF)


def resume_after_stop(spark, folder):
    """Run days still to do after the job stopped."""
    return runs.resume_after_stop(tables.read_run_history(spark, folder), AS_OF)


# -- encounter loads and the change feed -----------------------------------------------------


def encounter_ingest(spark, folder):
    """Load the encounter extract with its declared schema; accepted rows become the stays table, rejected rows go to quarantine."""
    stays, _ = ingest.ingest_encounters(spark, tables.table_path(folder, "encounters"), workspace(spark, "ingest"))
    return stays


def encounter_quarantine(spark, folder):
    """Encounters the ingest rejects, with the first rule each breaks."""
    return ingest.encounter_quarantine(tables.read_encounters(spark, folder))


INCREMENTAL_MARK = dt.datetime(2024, 6, 30, 0, 5)


def encounter_incremental_extract(spark, folder):
    """Encounters changed since the high-water mark 2024-06-30 00:05:00, appended to the staged table before the new mark is committed."""
    root = workspace(spark, "incremental")
    rows, _ = ingest.incremental_load(
        spark, tables.table_path(folder, "encounters"), f"{root}/staged", f"{root}/marks", INCREMENTAL_MARK
    )
    return rows


def encounter_change_merge(spark, folder):
    """The change feed applied to the snapshot, committed as the table's next version."""

    table = VersionedEncounters(spark, workspace(spark, "encounters"))
    base = table.initialise(tables.table_path(folder, "encounters"))
    table.apply_batch(tables.read_encounter_changes(spark, folder), base.number, whole=True)
    return table.current()


def late_change_report(spark, folder):
    """Change records that reached the feed more than an hour after their commit."""
    return changes.late_change_report(tables.read_encounter_changes(spark, folder))


# -- streams over the change feed ------------------------------------------------------


def _feed(spark, folder):
    return feed_at(spark, tables.table_path(folder, "encounter_changes"))


def _merge_stream(spark, folder, root, on_commit=None):
    return merge_change_stream(
        spark, tables.table_path(folder, "encounters"), _feed(spark, folder), f"{root}/encounters", f"{root}/checkpoint", on_commit
    )


def stream_change_dedup(spark, folder):
    """The change feed as a stream, each record passed on once."""
    root = workspace(spark, "stream-dedup")
    return dedupe_change_stream(spark, _feed(spark, folder), f"{root}/changes", f"{root}/checkpoint")


def encounter_change_stream_merge(spark, folder):
    """The change feed streamed into a versioned encounter table; returns the merged encounters."""
    return _merge_stream(spark, folder, workspace(spark, "stream-merge")).current()


def stream_open_stay_counts(spark, folder):
    """Open-stay counts per patient, changed after every merged micro-batch by what its stays add or take away."""
    root = workspace(spark, "stream-open-counts")
    counts = OpenStayCounts(spark, f"{root}/counts", POLICY)
    counts.follow(table := _merge_stream(spark, folder, root, counts.follow), table.latest())
    return counts.read()


def stream_threshold_alerts(spark, folder):
    """Threshold alerts at the feed's clock; new alerts are logged once per batch."""
    root = workspace(spark, "stream-alerts")
    log = AlertLog(spark, f"{root}/alerts")
    alerts = None

    def emit(table, version):
        nonlocal alerts
        alerts = cut_lineage(threshold_alerts(table.rows(version), VersionedEncounters.clock(version), POLICY))
        log.emit(version.number, alerts)

    table = _merge_stream(spark, folder, root, emit)
    if alerts is None:  # an empty feed has no batch
        emit(table, table.latest())
    return alerts


def stream_census(spark, folder):
    """Census of the merged encounters at the feed's clock, refreshed after every batch."""
    root = workspace(spark, "stream-census")
    tags = _tags(spark, folder)
    snapshots = CommittedVersions(spark, f"{root}/census")

    def refresh(table, version):
        snapshots.commit(version.number, census_at_clock(table.rows(version), tags, VersionedEncounters.clock(version), POLICY))

    table = _merge_stream(spark, folder, root, refresh)
    refresh(table, table.latest())
    return snapshots.read()


def live_tagging(spark, folder):
    """Managed tags kept right while the change feed streams in, with an audit event per change; returns all tags."""
    root = workspace(spark, "live-tags")
    live = LiveTags(spark, f"{root}/tags", _tags(spark, folder), POLICY)
    table = _merge_stream(spark, folder, root, live.follow)
    live.follow(table, table.latest())
    return live.tags()
