"""Large tables are dealt out into more tasks, not into larger ones."""

from staywatch.model import ENCOUNTER_CHANGES, ENCOUNTERS
from staywatch.operators import timelines
from staywatch.session import partitions_for


def test_partitions_grow_with_the_rows(spark):
    assert partitions_for(spark.range(10)) == 4
    assert partitions_for(spark.range(3_000_001)) == 13


def test_versions_are_compared_in_as_many_tasks_as_the_rows_need(spark, monkeypatch, capsys):
    monkeypatch.setattr(timelines, "partitions_for", lambda df: 7)
    timelines.versions_by_night(spark.createDataFrame([], ENCOUNTERS), spark.createDataFrame([], ENCOUNTER_CHANGES)).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange hashpartitioning(stay_id") == plan.count(", 7), ") > 0
