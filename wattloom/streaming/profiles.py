"""Streaming jobs that update profiles or use them to detect outliers in the live feed."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.functions.loads import hinges
from wattloom.models.hourly import (
    STORED_MODEL_COLUMNS,
    activity_load,
    fit_models,
    build_history,
    is_fitted,
    is_outlier,
    build_slot_history,
)
from wattloom.operators.skew import join_lookup
from wattloom.readings.feed import METER_HOUR_KEY, SLOT_KEY, filter_usable_readings
from wattloom.sources.tables import (
    KeyedTable,
    Table,
    partition_by_bucket,
    partition_by_month,
)
from wattloom.streaming.job import StreamJob
from wattloom.streaming.readings import LatestReadings


class HourlyStats(StreamJob):
    """Maintain ``stats`` of the feed's raw readings per meter and hour of day.

    This uses a plain streaming aggregation because its state is bounded at 24 rows per meter.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.stats = KeyedTable(
            spark,
            f"{output_dir}/stats",
            METER_HOUR_KEY,
            partition_by_bucket(spark, "meter_id"),
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return (
            filter_usable_readings(stream_df)
            .groupBy(*METER_HOUR_KEY)
            .agg(
                F.count("*").alias("n_rows"),
                F.avg("reading").alias("mean_reading"),
                F.stddev_pop("reading").alias("std_reading"),
                F.min("reading").alias("min_reading"),
                F.max("read_date").alias("last_date"),
            )
        )

    def process(self, batch_df: DataFrame, label: str) -> None:
        if self.stats.has(label):
            # Spark commits the aggregation state only if the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        self.stats.merge(batch_df, label=label)


class ActivityProfiles(LatestReadings):
    """Maintain ``models`` and their activity profiles from the latest readings in the feed.

    A late or revised day changes the lag features of later days, so each affected group is refitted
    from its stored slots. Slots are partitioned by month and meter bucket, so a batch rewrites only
    the affected months and a refit reads only the affected buckets.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        meter_partitioning = partition_by_bucket(spark, "meter_id")
        super().__init__(
            spark, output_dir, partition_by_month("read_date") | meter_partitioning
        )
        self.models = KeyedTable(
            spark, f"{output_dir}/models", METER_HOUR_KEY, meter_partitioning
        )

    def process(self, batch_df: DataFrame, label: str) -> None:
        super().process(batch_df, label)
        slots_df = self.slots.lookup(self.changed_by(label, METER_HOUR_KEY))
        refitted_df = fit_models(build_slot_history(slots_df))
        self.models.merge(refitted_df.select(*STORED_MODEL_COLUMNS), label=label)


class ProfileAlerts(StreamJob):
    """Append ``alerts`` for feed readings that are outliers against their profile in ``models``.

    Profiles are trained on days before ``live_from``; readings from that date onward are scored.
    """

    def __init__(self, spark: SparkSession, output_dir: str, live_from: datetime.date):
        super().__init__(spark, output_dir)
        self.is_live = F.col("read_date") >= live_from
        self.models = Table(spark, f"{output_dir}/models")
        self.alerts = Table(spark, f"{output_dir}/alerts")

    def learn(self, feed_df: DataFrame) -> None:
        """Fit and store the models and profiles used to score subsequent batches."""
        models_df = fit_models(
            build_history(filter_usable_readings(feed_df).filter(~self.is_live))
        )
        self.models.replace(models_df.filter(is_fitted()).select(*STORED_MODEL_COLUMNS))

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return (
            filter_usable_readings(stream_df)
            .filter(self.is_live)
            .withColumns(hinges("temperature"))
        )

    def process(self, batch_df: DataFrame, label: str) -> None:
        alerts_df = (
            join_lookup(batch_df, self.models.read(), METER_HOUR_KEY)
            .withColumn("excess", activity_load() - F.col("mean_activity"))
            .filter(is_outlier(F.col("excess"), F.col("std_activity")))
        )
        self.alerts.append(alerts_df.select(*SLOT_KEY, "reading", "excess"), label)
        self.alerts.compact_if_due()
