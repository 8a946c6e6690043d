"""Streaming jobs that store deduplicated readings or the latest version of each slot."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.operators.skew import reduce_clustered
from wattloom.readings.feed import (
    METER_DAY_KEY,
    SLOT_KEY,
    VERSION_COLUMNS,
    filter_usable_readings,
)
from wattloom.sources.layouts import (
    filter_malformed,
    parse_readings,
    filter_well_formed,
)
from wattloom.sources.scratch import cached
from wattloom.sources.tables import KeyedTable, Partitioning, Table, partition_by_day
from wattloom.streaming.job import StreamJob, append_new_rows


class LineIngest(StreamJob):
    """Parse reading lines into deduplicated ``records``; send malformed lines to ``quarantine``."""

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.records = Table(
            spark,
            f"{output_dir}/records",
            partition_by_day("read_date"),
            sort_by=SLOT_KEY,
        )
        self.quarantine = Table(spark, f"{output_dir}/quarantine")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return parse_readings(stream_df)

    def process(self, batch_df: DataFrame, label: str) -> None:
        with cached(batch_df) as parsed_df:
            append_new_rows(
                self.records, filter_well_formed(parsed_df).drop("file_name"), label
            )
            self.quarantine.append(filter_malformed(parsed_df), label)
        self.quarantine.compact_if_due()


class LatestReadings(StreamJob):
    """Upsert each slot's latest version and ``n_versions`` from the feed into ``slots``."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        partition_by: Partitioning | None = None,
    ):
        super().__init__(spark, output_dir)
        partition_by = partition_by or partition_by_day("read_date")
        self.slots = KeyedTable(spark, f"{output_dir}/slots", SLOT_KEY, partition_by)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return filter_usable_readings(stream_df)

    def process(self, batch_df: DataFrame, label: str) -> None:
        versions = batch_df.withColumns(
            {"n_versions": F.lit(1), "was_known": F.lit(False)}
        )
        incoming_df = reduce_clustered(versions, _get_latest_versions, METER_DAY_KEY)
        if not self.slots.exists():
            self.slots.merge(incoming_df, label=label)
            return
        with cached(incoming_df):
            matched_df = self.slots.lookup(incoming_df.select(*SLOT_KEY))
            existing_df = matched_df.withColumn("was_known", F.lit(True))
            self.slots.merge(
                _get_latest_versions(incoming_df.unionByName(existing_df)), label=label
            )

    def changed_by(self, label: str, keys: Sequence[str]) -> DataFrame:
        """Return the distinct ``keys`` of the slots that got a new latest version in this batch."""
        return (
            self.slots.written_as(label)
            .filter(~F.col("was_known"))
            .select(*keys)
            .distinct()
        )


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return each slot's latest version. Ties keep the stored row, so duplicates aren't changes."""
    slots_df = versions.groupBy(*SLOT_KEY).agg(
        F.max(F.struct(*VERSION_COLUMNS, "was_known")).alias("newest"),
        F.sum("n_versions").alias("n_versions"),
    )
    return slots_df.select(*SLOT_KEY, "newest.*", "n_versions")
