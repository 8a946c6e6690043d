"""Streaming jobs that aggregate load by station, amplify peaks or generate load from plans."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattloom.functions.clock import HOURS_PER_DAY, hour_start
from wattloom.functions.loads import amplify_peak
from wattloom.operators.skew import join_lookup
from wattloom.readings.feed import METER_KEY, METER_DAY_KEY, SLOT_KEY, is_usable
from wattloom.sources.scratch import cached
from wattloom.sources.tables import KeyedTable, Table, partition_by_day
from wattloom.streaming.job import StreamJob, append_new_rows
from wattloom.streaming.readings import LatestReadings
from wattloom.synthesis.expansion import day_average
from wattloom.synthesis.planned import PLANNED_COLUMNS, PlanContext, is_valid_plan

UNKNOWN_STATION_ID = -1

_STATION_HOUR_KEY = ("station_id", "ts")
_STATION_TOTAL_COLUMNS = ("n_on_time", "on_time_kwh", "n_late", "late_kwh")


class StationLoad(StreamJob):
    """Aggregate the feed into hourly ``totals`` per station, tracking late readings separately.

    A reading is late if it was received more than ``late_hours`` after the start of its hour.
    The ``seen`` table is used to deduplicate rows that are identical in all columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        meters: DataFrame,
        late_hours: int = 48,
    ):
        super().__init__(spark, output_dir)
        self.stations = meters.select("meter_id", "station_id")
        self.late_hours = late_hours
        self.seen = Table(
            spark, f"{output_dir}/seen", partition_by_day("read_date"), sort_by=SLOT_KEY
        )
        self.totals = KeyedTable(
            spark, f"{output_dir}/totals", _STATION_HOUR_KEY, partition_by_day("ts")
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(is_usable())

    def process(self, batch_df: DataFrame, label: str) -> None:
        append_new_rows(self.seen, batch_df, label)
        is_late = F.col("received_at") > hour_start(
            "read_date", F.col("read_hour") + self.late_hours
        )
        increments_df = join_lookup(
            self.seen.written_as(label), self.stations, METER_KEY, "left"
        ).select(
            F.coalesce("station_id", F.lit(UNKNOWN_STATION_ID)).alias("station_id"),
            hour_start("read_date", "read_hour").alias("ts"),
            (~is_late).cast("long").alias("n_on_time"),
            F.when(is_late, 0.0).otherwise(F.col("reading")).alias("on_time_kwh"),
            is_late.cast("long").alias("n_late"),
            F.when(is_late, F.col("reading")).otherwise(0.0).alias("late_kwh"),
        )
        if not self.totals.exists():
            self.totals.merge(_aggregate_station_totals(increments_df), label=label)
            return
        with cached(_aggregate_station_totals(increments_df)) as batch_totals_df:
            existing_df = self.totals.lookup(batch_totals_df.select(*_STATION_HOUR_KEY))
            self.totals.merge(
                _aggregate_station_totals(batch_totals_df.unionByName(existing_df)),
                label=label,
            )


def _aggregate_station_totals(df: DataFrame) -> DataFrame:
    agg_exprs = (F.sum(name).alias(name) for name in _STATION_TOTAL_COLUMNS)
    return df.groupBy(*_STATION_HOUR_KEY).agg(*agg_exprs)


class PeakAmplification(LatestReadings):
    """Amplify peaks in the feed, upserting each meter-day to ``released`` when complete or revised.

    Readings for incomplete days are buffered in the ``slots`` table.
    """

    def __init__(self, spark: SparkSession, output_dir: str, peak_ratio: float):
        super().__init__(spark, output_dir)
        self.peak_ratio = peak_ratio
        self.released = KeyedTable(
            spark, f"{output_dir}/released", SLOT_KEY, partition_by_day("read_date")
        )

    def process(self, batch_df: DataFrame, label: str) -> None:
        super().process(batch_df, label)
        with cached(self.changed_by(label, METER_DAY_KEY)) as changed_days_df:
            amplified_df = (
                self.slots.lookup(changed_days_df)
                .withColumn(
                    "n_hours", F.count("*").over(Window.partitionBy(*METER_DAY_KEY))
                )
                .withColumn("day_average", day_average("reading", *METER_DAY_KEY))
                .filter(F.col("n_hours") == HOURS_PER_DAY)
                .withColumn(
                    "load", amplify_peak("reading", "day_average", self.peak_ratio)
                )
                .select(*SLOT_KEY, "reading", "day_average", "load")
            )
            self.released.merge(amplified_df, label=label)


class SeriesOnDemand(StreamJob):
    """Expand valid plans into hourly ``series`` rows and quarantine the rest in ``set_aside``."""

    def __init__(self, spark: SparkSession, output_dir: str, context: PlanContext):
        super().__init__(spark, output_dir)
        self.context = context
        self.series = Table(spark, f"{output_dir}/series")
        self.set_aside = Table(spark, f"{output_dir}/set_aside")

    def process(self, batch_df: DataFrame, label: str) -> None:
        with cached(self.context.check(batch_df)) as validated_df:
            self.set_aside.append(
                validated_df.filter(~is_valid_plan()).select(
                    *batch_df.columns, "status"
                ),
                label,
            )
            self.series.append(
                self.context.expand(validated_df).select(*PLANNED_COLUMNS), label
            )
        self.set_aside.compact_if_due()
        self.series.compact_if_due()
