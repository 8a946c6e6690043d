"""Jobs that build the fleet tables from the readings feed and update them incrementally."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.models.hourly import (
    STORED_MODEL_COLUMNS,
    fit_models,
    build_history,
    build_slot_history,
)
from wattloom.models.profiles import assemble_profiles
from wattloom.operators.skew import in_skew_sample
from wattloom.readings.corrections import (
    correction_reject_reason,
    get_pending_corrections,
    get_active_readings,
    build_initial_slots,
)
from wattloom.readings.feed import (
    METER_KEY,
    SLOT_KEY,
    reading_reject_reason,
    filter_reported_readings,
)
from wattloom.sources.scratch import materialize
from wattloom.sources.tables import (
    KeyedTable,
    Table,
    partition_by_bucket,
    partition_by_month,
)


class FleetModels:
    """Builds ``models`` and ``profiles`` from a full feed; rejected rows go to ``quarantine``."""

    def __init__(self, spark: SparkSession, base_path: str):
        self.models = Table(spark, f"{base_path}/models")
        self.profiles = Table(spark, f"{base_path}/profiles")
        self.quarantine = Table(spark, f"{base_path}/quarantine")

    def rebuild(self, feed: DataFrame) -> None:
        """Overwrite all three tables. Each keeps its previous data until its write completes."""
        validated = feed.withColumn("reject_reason", reading_reject_reason())
        is_rejected = F.isnotnull("reject_reason")
        rejected_or_sampled = materialize(
            validated.filter(is_rejected | in_skew_sample(feed.sparkSession))
        )
        self.quarantine.replace(rejected_or_sampled.filter(is_rejected))
        models = fit_models(
            build_history(
                filter_reported_readings(feed),
                probe=rejected_or_sampled.filter(~is_rejected),
            )
        )
        self.models.replace(models.select(*STORED_MODEL_COLUMNS))
        self.profiles.replace(assemble_profiles(self.models.read()))


class CorrectedFleet:
    """Maintains one reading per slot and one profile per meter as late corrections arrive.

    Every step is idempotent, so it is safe to retry after a failure or to replay corrections.
    Readings are partitioned by month and meter bucket; a correction rewrites only its partition.
    """

    def __init__(self, spark: SparkSession, base_path: str):
        meter_partitioning = partition_by_bucket(spark, "meter_id")
        self.slots = KeyedTable(
            spark,
            f"{base_path}/slots",
            SLOT_KEY,
            partition_by_month("read_date") | meter_partitioning,
        )
        self.profiles = KeyedTable(
            spark, f"{base_path}/profiles", METER_KEY, meter_partitioning
        )
        self.quarantine = Table(spark, f"{base_path}/quarantine")

    def readings(self) -> DataFrame:
        """Return the active readings, with all merged corrections applied."""
        return get_active_readings(self.slots.read())

    def store_readings(self, feed: DataFrame, label: str | None = None) -> None:
        """Reload the slots from the feed's current readings, preserving merged corrections."""
        slots = build_initial_slots(feed)
        if self.slots.exists():
            corrected = self.slots.read().filter(F.isnotnull("change_id"))
            slots = slots.join(corrected, list(SLOT_KEY), "left_anti").unionByName(
                corrected
            )
        self.slots.replace(slots, label)

    def store_profiles(self, label: str | None = None) -> None:
        """Refit every meter's profile and overwrite the profiles table."""
        self.profiles.replace(
            self._profiles_of(self.readings(), refreshed=False), label
        )

    def merge_corrections(self, corrections: DataFrame) -> None:
        """Merge valid corrections and quarantine invalid ones."""
        validated = corrections.withColumn("reject_reason", correction_reject_reason())
        self.quarantine.append_new(
            validated.filter(F.isnotnull("reject_reason")), "change_id"
        )
        valid_corrections = validated.filter(F.isnull("reject_reason"))
        self.slots.merge(
            get_pending_corrections(
                self.slots.read(near=valid_corrections), valid_corrections
            )
        )

    def refresh_profiles(self, corrections: DataFrame) -> None:
        """Merge corrections, refit only affected meters, and delete profiles with no readings."""
        self.merge_corrections(corrections)
        affected_meters = (
            corrections.filter(correction_reject_reason().isNull())
            .select("meter_id")
            .distinct()
        )
        readings = get_active_readings(self.slots.lookup(affected_meters))
        self.profiles.merge(
            self._profiles_of(readings, refreshed=True), deletes=affected_meters
        )

    def catch_up(self, feed: DataFrame, corrections: DataFrame) -> None:
        """Rebuild readings and profiles if the feed has changed, then apply the corrections."""
        checksum = feed.select(
            F.sum(F.xxhash64(*feed.columns).cast("decimal(28)"))
        ).first()[0]
        label = next(filter(None, reversed(self.slots.labels())), "")
        if not label.endswith(f"-checksum{checksum}"):
            label = f"feed{uuid.uuid4().hex[:8]}-checksum{checksum}"
            self.store_readings(feed, label)
        if not self.profiles.has(label):
            self.store_profiles(label)
        self.refresh_profiles(corrections)

    @staticmethod
    def _profiles_of(readings: DataFrame, *, refreshed: bool) -> DataFrame:
        profiles = assemble_profiles(fit_models(build_slot_history(readings)))
        return profiles.withColumn("refreshed", F.lit(refreshed))
