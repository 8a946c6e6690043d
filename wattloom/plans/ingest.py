"""Jobs that ingest text lines into typed tables and quarantine malformed lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.models.profiles import get_latest_profiles
from wattloom.sources.layouts import (
    filter_malformed,
    parse_profiles,
    parse_readings,
    filter_well_formed,
)
from wattloom.sources.scratch import materialize
from wattloom.sources.tables import KeyedTable, Table
from wattloom.sources.text_files import require_well_formed
from wattloom.synthesis.traces import file_traces

_STATUS_PARTITIONING = {
    "reject_reason": "if(reject_reason IS NULL, 'accepted', 'quarantine')"
}


class IngestedLines:
    """Parsed reading lines, each written once to the ``accepted`` or ``quarantine`` partition."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(spark, path, _STATUS_PARTITIONING)

    def add(self, lines: DataFrame) -> None:
        """Parse and append the lines whose ``line_id`` is not already in the table."""
        self.table.append_new(parse_readings(lines), "line_id")

    def accepted(self) -> DataFrame:
        """Return the typed fields of the well-formed lines."""
        return filter_well_formed(self.table.read())

    def quarantine(self) -> DataFrame:
        """Return the malformed lines with their source file and reject reason."""
        return filter_malformed(self.table.read())


def load_profiles(
    lines: DataFrame, quarantine: Table, *, strict: bool = False
) -> DataFrame:
    """Return each meter's latest well-formed profile. If ``strict``, raise on malformed lines."""
    parsed = parse_profiles(lines)
    if strict:
        require_well_formed(parsed)
    quarantine.append_new(filter_malformed(parsed), "line_id")
    return get_latest_profiles(filter_well_formed(parsed))


def load_traces(lines: DataFrame, quarantine: Table) -> DataFrame:
    """Return each file's ``trace``, quarantining files whose first line is malformed."""
    parsed = file_traces(lines)
    quarantine.append_new(filter_malformed(parsed), "line_id")
    return filter_well_formed(parsed)


def upsert_profiles(
    lines: DataFrame, profiles: KeyedTable, quarantine: Table
) -> DataFrame:
    """Upsert profile lines into a table and return all its rows with an ``outcome`` column."""
    incoming = materialize(
        load_profiles(lines, quarantine).drop("line_id", "n_versions")
    )
    existing_keys = profiles.read().select("meter_id", F.lit(True).alias("was_stored"))
    profiles.merge(incoming)
    changes = incoming.join(existing_keys, "meter_id", "left").select(
        "meter_id",
        F.when(F.col("was_stored"), "updated").otherwise("inserted").alias("outcome"),
    )
    return profiles.read().join(changes, "meter_id", "left").fillna({"outcome": "kept"})
