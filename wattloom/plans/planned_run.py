"""Incremental job that syncs the planned series table with its plans, one partition at a time."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.sources.tables import Table, partition_by_bucket
from wattloom.synthesis.planned import PLANNED_COLUMNS, PlanContext, is_valid_plan

ROWS_PER_PART = 500_000_000

# If there are no plans, write one empty partition so that the table still exists.
_EMPTY_STEP = (0, "0", 1)


class PlannedRun:
    """Maintains validated ``plans``, their hourly ``series`` and rejected plans (``set_aside``).

    In addition to ``PLANNED_COLUMNS``, each series has ``run``, the zero-based number of the run
    that generated it, and ``had_rows``, which is true if it had rows before that run.
    """

    def __init__(self, spark: SparkSession, base_path: str):
        self.spark = spark
        self.plans = Table(spark, f"{base_path}/plans")
        self.series = Table(spark, f"{base_path}/series")
        self.set_aside = Table(spark, f"{base_path}/set_aside")

    def generate(
        self, plans: DataFrame, context: PlanContext, rows_per_part: int = ROWS_PER_PART
    ) -> None:
        """Sync the series table with ``plans``, generating only missing or stale series.

        A series is regenerated if any column of its plan, or its scenario, trace or profile, has
        changed. It is deleted if its plan is removed or becomes invalid. Pending work is recorded
        in the ``plans`` table first, so a failure loses at most the partition in progress,
        regardless of the next call's arguments. The first call fixes the number of partitions.
        """
        self._note_changes(context.check(plans), rows_per_part)
        stored_plans = self.plans.read()
        recorded_steps = (
            stored_plans.select("run", "part", "n_parts").distinct().collect()
        )
        steps = sorted(recorded_steps) or [_EMPTY_STEP]
        rejected_plans = stored_plans.filter(~is_valid_plan()).select(
            *plans.columns, "status"
        )
        self.set_aside.replace(rejected_plans, f"run-{steps[-1][0]}")
        committed_labels = set(self.series.labels())
        for run, part, n_parts in steps:
            if (label := f"run-{run}-part-{part}") not in committed_labels:
                pending_plans = stored_plans.filter(
                    (F.col("run") == run) & (F.col("part") == part)
                )
                hourly_rows = context.expand(pending_plans).select(
                    *PLANNED_COLUMNS, "run", "had_rows"
                )
                series = Table(self.spark, self.series.path, self._parts(n_parts))
                series.rewrite(
                    pending_plans.select("series_id"), hourly_rows, label, within=part
                )

    def _parts(self, n_parts: int) -> dict[str, str]:
        return partition_by_bucket(self.spark, "series_id", n_parts)

    def _note_changes(self, validated_plans: DataFrame, rows_per_part: int) -> None:
        """Store the plans, assigning added, changed and removed ones to a new run."""
        validated_plans = validated_plans.withColumn(
            "digest", F.xxhash64(F.to_json(F.struct("*")))
        )
        if not self.plans.exists():
            n_rows = validated_plans.select(F.sum("expected_rows")).first()[0] or 1
            initial_plans = validated_plans.withColumns(
                {"run": F.lit(0), "had_rows": F.lit(False)}
            )
            self._store(initial_plans, math.ceil(n_rows / rows_per_part))
            return
        stored_plans = self.plans.read()
        previous_state = F.struct(
            "digest", "run", "had_rows", is_valid_plan().alias("ran")
        ).alias("before")
        joined = validated_plans.join(
            stored_plans.select("series_id", previous_state), "series_id", "full"
        )
        is_unchanged = F.col("digest").eqNullSafe(F.col("before.digest"))
        if not joined.filter(~is_unchanged).isEmpty():
            last_run, n_parts = stored_plans.select(
                F.max("run"), F.max("n_parts")
            ).first()
            run = F.when(is_unchanged, F.col("before.run")).otherwise(
                (last_run or 0) + 1
            )
            was_valid = F.expr("before.ran IS TRUE")
            had_rows = F.when(is_unchanged, F.col("before.had_rows")).otherwise(
                was_valid
            )
            updated_plans = joined.withColumns({"run": run, "had_rows": had_rows}).drop(
                "before"
            )
            self._store(updated_plans, n_parts or 1)

    def _store(self, plans: DataFrame, n_parts: int) -> None:
        part = F.expr(self._parts(n_parts)["series_id"])
        self.plans.replace(plans.withColumns({"part": part, "n_parts": F.lit(n_parts)}))
