"""staywatch: duration-based status tagging of hospital stays on Spark.

Given encounters (stays with a start and an optional end) and the labels
currently held by patients, the library measures how long each inpatient
stay has run, tags patients *at risk of long stay* and *long stay* at
configurable thresholds, clears those tags after discharge, replaces labels
of other processes, and keeps an audit log and a run report.  Everything is
expressed as DataFrame transformations so Catalyst and adaptive execution
plan the work; the nightly job, backfills, change-feed merges and the
streaming variants are built on the same operators.
"""

from staywatch.model import Policy, RunResult

__all__ = ["Policy", "RunResult"]
