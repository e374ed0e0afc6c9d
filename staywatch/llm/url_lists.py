"""Filter captured URLs by the list entries that were in force when each was fetched.

A list is a log of dated changes: an entry is listed or removed on a day.  The
changes become periods of validity, and every capture is joined with the
periods that hold at its own time, so a host listed last week does not take out
what was fetched from it last year.  All of it is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def validity_periods(changes: DataFrame) -> DataFrame:
    """``entry, category, valid_from, valid_to`` from dated changes ``entry, category, changed_on, listed``.

    A period runs from a listing to the next change of the same entry and
    category; ``valid_to`` is null while it lasts.  Of changes on one day a
    removal counts last.  Entries are compared in lower case without a final
    slash; rows with a null entry, day or ``listed`` say nothing and are left out.
    """
    known = changes.where("entry is not null and changed_on is not null and listed is not null").select(
        F.regexp_replace(F.lower(F.trim("entry")), "/+$", "").alias("entry"),
        "category",
        F.col("changed_on").cast("timestamp_ntz").alias("valid_from"),
        "listed",
    )
    daily = known.groupBy("entry", "category", "valid_from").agg(F.min("listed").alias("listed"))
    following = Window.partitionBy("entry", "category").orderBy("valid_from")
    return (
        daily.withColumn("valid_to", F.lead("valid_from").over(following))
        .where("listed")
        .select("entry", "category", "valid_from", "valid_to")
    )


def filter_captures(
    captures: DataFrame, changes: DataFrame, id_column: str = "page_id", url_column: str = "url", time_column: str = "fetched_at"
) -> DataFrame:
    """Say for each capture whether a list entry was in force for it when it was fetched.

    An entry is a domain, which covers its subdomains, or a host with a path,
    which covers what lies below.  Returns one row per capture: identifier, URL,
    time, ``blocked``, and of the longest entry that applied ``entry``,
    ``category`` and ``valid_from`` (of equal ones the last category).  A
    capture with a null or malformed URL or a null time is not blocked.
    """
    periods = validity_periods(changes)
    depth = periods.agg(F.max(F.size(F.split("entry", "/")))).first()[0] or 1
    seen = captures.select(
        F.col(id_column).alias("id"), F.col(url_column).alias("url"), F.col(time_column).cast("timestamp_ntz").alias("at")
    )
    keys = seen.where("url is not null and at is not null").distinct()
    keyed = keys.select("*", F.explode(covering_entries(F.col("url"), depth)).alias("entry"))
    hits = keyed.join(periods, "entry").where("valid_from <= at and (valid_to is null or at < valid_to)")
    strongest = F.max(F.struct(F.length("entry").alias("size"), "entry", "category", "valid_from")).alias("hit")
    blocked = hits.groupBy(F.col("url").alias("hit_url"), F.col("at").alias("hit_at"), F.col("id").alias("hit_id")).agg(strongest)
    same = (F.col("url") == F.col("hit_url")) & (F.col("at") == F.col("hit_at")) & F.col("id").eqNullSafe(F.col("hit_id"))
    return seen.join(blocked, same, "left").select(
        F.col("id").alias(id_column),
        F.col("url").alias(url_column),
        F.col("at").alias(time_column),
        F.col("hit").isNotNull().alias("blocked"),
        "hit.entry",
        "hit.category",
        "hit.valid_from",
    )


def covering_entries(url: Column, depth: int) -> Column:
    """Every entry that would cover the URL: its domains, and the host with up to ``depth - 1`` path segments."""
    parts = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)[^/?#]*/*([^?#]*)"
    host = F.regexp_replace(F.lower(F.regexp_extract(url, parts, 1)), r"\.+$", "")
    labels = F.split(host, r"\.")
    folders = F.array_remove(F.split(F.lower(F.regexp_extract(url, parts, 2)), "/"), "")
    domains = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    paths = F.transform(
        F.slice(folders, 1, depth - 1), lambda _, i: F.concat_ws("/", host, F.array_join(F.slice(folders, 1, i + 1), "/"))
    )
    return F.array_distinct(F.concat(domains, paths))
