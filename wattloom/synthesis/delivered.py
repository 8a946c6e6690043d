"""Process pre-generated series delivered as text, which may have missing or duplicate hours."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.functions.clock import HOURS_PER_DAY, timestamp_to_epoch_hour
from wattloom.functions.loads import amplify_peak
from wattloom.functions.numeric import finite_or_null
from wattloom.synthesis.expansion import day_average


def deduplicate_series(series_df: DataFrame) -> DataFrame:
    """Keep the row with the highest ``line_id`` for each series and timestamp."""
    agg_exprs = [
        F.max_by(name, "line_id").alias(name) for name in ("load", "temperature")
    ]
    return series_df.groupBy("series_id", "ts").agg(*agg_exprs)


def get_latest_known_loads(series_df: DataFrame) -> DataFrame:
    """Drop rows with a NaN load, then apply ``deduplicate_series``."""
    return deduplicate_series(series_df.filter(~F.isnan("load")))


def audit_series(series_df: DataFrame) -> DataFrame:
    """Report each series' time range, missing, duplicate and conflicting hours, and invalid rows.

    A series is ``sound`` if it covers whole days with exactly one valid row per hour.
    """
    is_invalid = (F.col("load") < 0) | F.isnan("load") | F.isnan("temperature")
    has_conflict = (F.min("load") != F.max("load")) | (
        F.min("temperature") != F.max("temperature")
    )
    hourly_df = series_df.groupBy("series_id", "ts").agg(
        F.count("*").alias("n_rows"),
        has_conflict.alias("conflicting"),
        F.count_if(is_invalid).alias("n_bad_values"),
    )
    n_hours = (
        timestamp_to_epoch_hour(F.max("ts")) - timestamp_to_epoch_hour(F.min("ts")) + 1
    )
    audit_df = hourly_df.groupBy("series_id").agg(
        F.sum("n_rows").alias("n_rows"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        (n_hours - F.count("*")).alias("n_missing"),
        F.count_if(F.col("n_rows") > 1).alias("n_repeated"),
        F.count_if("conflicting").alias("n_conflicting"),
        F.sum("n_bad_values").alias("n_bad_values"),
    )
    covers_whole_days = (F.hour("first_ts") == 0) & (
        F.hour("last_ts") == HOURS_PER_DAY - 1
    )
    passes_checks = F.greatest("n_missing", "n_repeated", "n_bad_values") == 0
    return audit_df.withColumn("sound", covers_whole_days & passes_checks)


def describe_series(series_df: DataFrame) -> DataFrame:
    """Compute the minimum, mean and population standard deviation of each series' finite values."""
    agg_funcs = {"min": F.min, "mean": F.avg, "std": F.stddev_pop}
    agg_exprs = [
        agg_func(finite_or_null(name)).alias(f"{prefix}_{name}")
        for name in ("load", "temperature")
        for prefix, agg_func in agg_funcs.items()
    ]
    return series_df.groupBy("series_id").agg(F.count("*").alias("n_rows"), *agg_exprs)


def amplify_series(series_df: DataFrame, peak_ratio: float) -> DataFrame:
    """Amplify peak loads, keeping the inputs as ``raw_load`` and ``day_average``."""
    return (
        series_df.withColumnRenamed("load", "raw_load")
        .withColumn(
            "day_average", day_average("raw_load", "series_id", F.to_date("ts"))
        )
        .withColumn("load", amplify_peak("raw_load", "day_average", peak_ratio))
        .select("series_id", "ts", "raw_load", "day_average", "load", "temperature")
    )
