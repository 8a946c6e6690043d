"""Tuning parameters, read from the Spark session so they can be set with ``--conf``."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer Spark configuration setting with a default value."""

    key: str
    default: int

    def value(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# A key with more rows than this is treated as skewed and split across multiple tasks.
HEAVY_KEY_ROWS = Setting("spark.wattloom.heavyKeyRows", 250_000)

# Maximum rows per task when repartitioning ahead of multiple sorts or wide aggregations.
GROUPED_ROWS_PER_TASK = Setting("spark.wattloom.groupedRowsPerTask", 1_000_000)

# A lookup table within both of these limits is broadcast.
BROADCAST_ROWS = Setting("spark.wattloom.broadcastRows", 4_000_000)
BROADCAST_BYTES = Setting("spark.wattloom.broadcastBytes", 64 * 2**20)

# Number of buckets for a new table partitioned by meter; 0 means one per core.
TABLE_BUCKETS = Setting("spark.wattloom.tableBuckets", 0)

# Target number of hourly rows per task when generating series.
GENERATED_ROWS_PER_TASK = Setting("spark.wattloom.generatedRowsPerTask", 4_000_000)
