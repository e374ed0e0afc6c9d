"""Where nightly runs write: tags per run date, an audit log, run reports.

Layout under ``root``::

    tags/run_date=YYYY-MM-DD/attempt=ID/      all tags after that run
    audit/run_date=YYYY-MM-DD/attempt=ID/     audit rows appended by that run
    reports/run_date=YYYY-MM-DD/attempt=ID/   the run report, written last

Nights that follow the change feed (``plans.nights``) add ``changes`` and now and
then ``encounters`` to their attempts.

Parquet has no transactions, so every attempt writes tags, then audit, then
the report to folders of its own, and counts only once its report is complete.
What an interrupted attempt left is never read, and its day can be run again.
A day with a report is refused: runs are not idempotent, so a repeat must be
deliberate.  The report rows also carry the key high-water marks the next run
continues from.

A discharge logs the removal of every managed tag of its patient.  A placeholder
patient with very many stays and tags would have their product of such rows, equal
but for their keys, so these are written once with their number.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staywatch.model import AUDIT, AUDIT_GROUPS, REPORT, TAGS
from staywatch.operators.keys import each_repeat
from staywatch.session import list_names, path_exists


class RunDateTaken(RuntimeError):
    """The run date is already done, or in a series of nights a later one is."""


class TagStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @staticmethod
    def new_attempt() -> str:
        return uuid.uuid4().hex[:12]

    def attempt_dir(self, table: str, day: dt.date, attempt: str) -> str:
        """Where an attempt writes one of the tables ``tags``, ``audit`` and ``reports``."""
        return f"{self.root}/{table}/run_date={day.isoformat()}/attempt={attempt}"

    def write_days(self, table: str, rows: DataFrame, attempt: str) -> None:
        """Write an attempt's rows of several days at once, each to the folder of its ``run_date``."""
        days = rows.withColumn("attempt", F.lit(attempt)).write.partitionBy("run_date", "attempt")
        days.mode("append").parquet(f"{self.root}/{table}")

    def finished_attempt(self, day: dt.date) -> str | None:
        """The attempt whose report is complete, if the day is done."""
        for name in list_names(self.spark, f"{self.root}/reports/run_date={day.isoformat()}"):
            attempt = name.removeprefix("attempt=")
            if path_exists(self.spark, f"{self.attempt_dir('reports', day, attempt)}/_SUCCESS"):
                return attempt
        return None

    def is_done(self, day: dt.date) -> bool:
        return self.finished_attempt(day) is not None

    def done_days(self) -> list[dt.date]:
        days = []
        for name in list_names(self.spark, f"{self.root}/reports"):
            if name.startswith("run_date="):
                day = dt.date.fromisoformat(name.split("=", 1)[1])
                if self.is_done(day):
                    days.append(day)
        return sorted(days)

    def _read(self, table: str, days: list[dt.date], schema: T.StructType) -> DataFrame:
        """The rows that finished runs of these days wrote."""
        paths = [self.attempt_dir(table, day, self.finished_attempt(day)) for day in days]
        if not paths:
            return self.spark.createDataFrame([], schema)
        read = self.spark.read.schema(schema).option("basePath", f"{self.root}/{table}").parquet(*paths)
        return read.select(*schema.names)

    def marks(self) -> tuple[int, int] | None:
        """The highest keys that any finished run has given out, if there is one."""
        schema = T.StructType().add("tag_high_water", "long").add("audit_high_water", "long")
        row = self._read("reports", self.done_days(), schema).agg(F.max("tag_high_water"), F.max("audit_high_water")).first()
        return None if row[0] is None else (int(row[0]), int(row[1]))

    def run_instant(self, day: dt.date) -> dt.datetime:
        """The instant that the finished run of a day was for."""
        return self._read("reports", [day], T.StructType().add("as_of", "timestamp_ntz")).first()[0]

    def finished_folders(self, table: str) -> dict[dt.date, str]:
        """Where finished runs wrote ``table``, for those that did."""
        folders = {day: self.attempt_dir(table, day, self.finished_attempt(day)) for day in self.done_days()}
        return {day: path for day, path in folders.items() if path_exists(self.spark, path)}

    def read_tags(self, day: dt.date) -> DataFrame:
        return self._read("tags", [day], TAGS)

    def tags_before(self, day: dt.date) -> DataFrame | None:
        """The tags that the latest finished run before ``day`` left."""
        earlier = [done for done in self.done_days() if done < day]
        return self.read_tags(earlier[-1]) if earlier else None

    def read_audit(self, day: dt.date | None = None) -> DataFrame:
        """Audit rows of one run date, or of all runs."""
        return each_repeat(self.read_audit_groups(day), "audit_id").select(*AUDIT.names)

    def read_audit_groups(self, day: dt.date | None = None) -> DataFrame:
        """The audit rows as they are written: equal ones once, with their number in ``repeats``."""
        days = self.done_days()
        groups = self._read("audit", days if day is None else [one for one in days if one == day], AUDIT_GROUPS)
        return groups.fillna(1, ["repeats"])

    def read_reports(self) -> DataFrame:
        """Reports of every finished run, with their run_date."""
        schema = T.StructType([T.StructField("run_date", T.DateType()), *REPORT.fields])
        return self._read("reports", self.done_days(), schema)

    def read_report(self, day: dt.date) -> DataFrame:
        return self._read("reports", [day], REPORT)
