"""Late-arriving upserts and deletes for a table with one reading per slot.

Each slot stores the version of its last applied correction, and a deleted slot is kept as a
tombstone with a null reading. Stale or redelivered corrections are therefore always no-ops.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattloom.functions.numeric import finite_or_null, is_finite
from wattloom.readings.feed import SLOT_KEY, get_current_readings, slot_reject_reason


def correction_reject_reason() -> Column:
    """Return the first invalid field of a correction, or null if the correction is valid."""
    change_kind = F.col("change_kind")
    payload_reject_reason = (
        F.when(
            (change_kind == "delete")
            | ((change_kind == "upsert") & is_finite("reading")),
            None,
        )
        .when(change_kind == "upsert", "reading")
        .otherwise("change_kind")
    )
    return F.coalesce(slot_reject_reason(), payload_reject_reason)


def build_initial_slots(feed: DataFrame) -> DataFrame:
    """Convert the feed's current readings to the stored table's schema."""
    return get_current_readings(feed).select(
        *SLOT_KEY,
        "reading",
        "temperature",
        F.lit(None).cast("timestamp_ntz").alias("issued_at"),
        F.lit(None).cast("long").alias("change_id"),
    )


def get_pending_corrections(
    stored_slots: DataFrame, corrections: DataFrame
) -> DataFrame:
    """Return each slot's latest correction, in the stored schema, if newer than the stored row."""
    is_upsert = F.col("change_kind") == "upsert"
    version = F.struct(
        "issued_at",
        "change_id",
        F.when(is_upsert, F.col("reading")).alias("reading"),
        F.when(is_upsert, finite_or_null("temperature")).alias("temperature"),
    )
    latest = corrections.groupBy(*SLOT_KEY).agg(F.max(version).alias("latest"))
    incoming = latest.select(*SLOT_KEY, "latest.*").alias("new")
    applied = stored_slots.filter(F.isnotnull("change_id")).alias("old")
    key_conditions = [F.col(f"new.{name}") == F.col(f"old.{name}") for name in SLOT_KEY]
    is_stale = F.expr(
        "(old.issued_at, old.change_id) >= (new.issued_at, new.change_id)"
    )
    return incoming.join(applied, [*key_conditions, is_stale], "left_anti").select(
        stored_slots.columns
    )


def get_active_readings(stored_slots: DataFrame) -> DataFrame:
    """Return the non-deleted slots with a ``corrected`` flag."""
    return stored_slots.filter(F.isnotnull("reading")).select(
        *SLOT_KEY, "reading", "temperature", F.isnotnull("change_id").alias("corrected")
    )
