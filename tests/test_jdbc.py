"""JDBC reader options and the staging export's empty case (no database is needed)."""

from staywatch.model import TAGS
from staywatch.plans.export import export_tag_changes, tag_changes
from staywatch.sources.jdbc import read_inpatient_encounters


class RecordingReader:
    """Stands in for ``spark.read`` and records the options a read would use."""

    def __init__(self, frame):
        self.options = {}
        self.frame = frame

    def format(self, name):
        self.options["format"] = name
        return self

    def option(self, key, value):
        self.options[key] = value
        return self

    def load(self):
        return self.frame


class SessionWithReader:
    def __init__(self, reader):
        self.read = reader


def test_reader_splits_by_key_ranges_and_keeps_time_zoneless(spark):
    rows = spark.createDataFrame(
        [(1, 10, "I", None, None, None), (2, 11, "I ", None, None, None)],
        "stay_id long, patient_id long, stay_type string, admitted_at timestamp_ntz, discharge_date date, discharged_at timestamp_ntz",
    )
    reader = RecordingReader(rows)
    df = read_inpatient_encounters(SessionWithReader(reader), "jdbc:example://db", "encounters", 1, 1000, 16)
    assert reader.options["format"] == "jdbc"
    assert reader.options["partitionColumn"] == "stay_id"
    assert (reader.options["lowerBound"], reader.options["upperBound"], reader.options["numPartitions"]) == ("1", "1000", "16")
    assert reader.options["preferTimestampNTZ"] == "true"
    assert [r["stay_id"] for r in df.collect()] == [1]


def test_export_writes_nothing_without_changes(spark):
    tags = spark.createDataFrame([(1, 5, 46), (2, 6, None)], TAGS)
    changes = tag_changes(tags, tags)
    assert changes.count() == 0
    assert export_tag_changes(changes, "jdbc:example://db", "removed", "added") == 0
