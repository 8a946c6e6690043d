"""SparkSession builder with defaults tuned for the library's jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Reuse compiled code for stages that repeat across jobs and micro-batches.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.codegen.useIdInClassName": "false",
    # A reading takes about three bytes in Parquet, so 1 MB holds enough rows to justify a task.
    "spark.sql.files.openCostInBytes": "1m",
    # Parallel partition discovery launches a job, which only pays off with hundreds of partitions.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    # Capturing a call site for every column expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "wattloom",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession, deferring to ``spark-submit`` if ``master`` is not set.

    ``settings`` overrides the default configuration. Results do not depend on these defaults or on
    the session time zone, so any other session also works.
    """
    builder = SparkSession.builder.appName(app_name).config(
        map=_DEFAULT_SPARK_CONF | dict(settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()
