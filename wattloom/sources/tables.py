"""Partitioned Parquet tables with idempotent append, overwrite and merge operations.

Plain Parquet does not support merges, and an overwrite loses data if the job fails partway through.
Here each write creates a numbered subdirectory, committed with a single rename. It contains the
affected partitions and a manifest of the current locations of all partitions. Reads are therefore
plain scans, and both lookups and merges benefit from partition pruning.

A write may have a label, such as a streaming batch ID; repeating a labeled write is a no-op.
Files are never deleted, and concurrent writers are not supported.
"""

import json
import re
from collections.abc import Collection, Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattloom.operators.skew import fits_broadcast
from wattloom.settings import TABLE_BUCKETS
from wattloom.sources.files import (
    list_names,
    publishing,
    read_text_file,
    size_in_bytes,
    write_text_file,
)
from wattloom.sources.scratch import cached

# Maps each partitioning column to the SQL expression that computes its partition value.
Partitioning = Mapping[str, str]

_WRITE_NAME_PATTERN = re.compile(r"\d{9}(?:-.+)?")
_MANIFEST_FILE = "_content"
_PARTITION_COLUMN = "partition"

# Compact partitions with more than _MAX_PIECES fragments. To limit write amplification, a
# directory is rewritten only once newer ones total at least _COMPACTION_RATIO of its size.
_MAX_PIECES = 16
_COMPACTION_RATIO = 0.25


def partition_by_day(column: str) -> dict[str, str]:
    """Partition by the calendar day of a date or timestamp column."""
    return {column: f"string(date({column}))"}


def partition_by_month(column: str) -> dict[str, str]:
    """Partition by the calendar month of a date column."""
    return {column: f"string(trunc({column}, 'month'))"}


def partition_by_bucket(
    spark: SparkSession, column: str, num_buckets: int | None = None
) -> dict[str, str]:
    """Partition by hash bucket; the count defaults to ``TABLE_BUCKETS``, then default parallelism."""
    num_buckets = (
        num_buckets
        or TABLE_BUCKETS.value(spark)
        or spark.sparkContext.defaultParallelism
    )
    return {column: f"string(pmod(xxhash64(bigint({column})), {num_buckets}))"}


class _WriteBatch(NamedTuple):
    """Data for one write: ``new`` rows, plus existing rows that are copied without a shuffle."""

    new: DataFrame
    in_place: DataFrame | None = None
    within: str | None = None


class _Manifest(NamedTuple):
    schema: dict
    partition_by: Partitioning
    folders: dict[str, list[str]]

    def folders_near(self, df: DataFrame | None = None) -> list[str]:
        """Return the directories of partitions that may match ``df``, or all if it is None."""
        columns = () if df is None else df.columns
        indices = [
            index for index, column in enumerate(self.partition_by) if column in columns
        ]
        target_partitions = self.partitions_of(df) if indices else {""}
        matching = (
            n
            for n in self.folders
            if "_".join(n.split("_")[i] for i in indices) in target_partitions
        )
        return [folder for name in matching for folder in self.folders[name]]

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Collect distinct partition names using the partitioning columns present in ``df``.

        The result has at most one entry per day and bucket.
        """
        partition_exprs = {
            column: sql
            for column, sql in self.partition_by.items()
            if column in df.columns
        }
        return {
            name
            for (name,) in df.select(_partition_name(partition_exprs))
            .distinct()
            .collect()
        }


class Table:
    """A Parquet table that stores each partition in one or more directories."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Partitioning | None = None,
        sort_by: Sequence[str] = (),
    ):
        """Configure the table. An existing table keeps its partitioning until it is overwritten.

        With ``sort_by``, each write clusters rows by partition and sorts them, which reduces the
        file count and enables data skipping. Otherwise, rows are written without a shuffle.
        """
        self.spark = spark
        self.path = path
        self.partition_by = dict(partition_by or {})
        self.sort_by = list(sort_by)

    def exists(self) -> bool:
        """Return whether any write has been committed, even an empty one."""
        return bool(self._writes())

    def labels(self) -> list[str]:
        """Return each committed write's label, oldest first, or an empty string if unlabeled."""
        return list(map(_parse_write_label, self._writes()))

    def has(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return label in self.labels()

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes.

        If ``near`` is given, prune partitions using the partitioning columns it contains.
        """
        manifest = self._content(self._writes())
        return self._scan(manifest, manifest.folders_near(near))

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows that match ``keys_df``, using all of its columns as join keys."""
        join_keys_df = F.broadcast(keys_df) if fits_broadcast(keys_df) else keys_df
        return self.read(keys_df).join(join_keys_df, keys_df.columns, "left_semi")

    def written_as(self, label: str) -> DataFrame:
        """Return only the rows from the write with this label."""
        matching_writes = [
            name for name in self._writes() if _parse_write_label(name) == label
        ]
        return self._scan(self._content(matching_writes), matching_writes)

    def append(self, df: DataFrame, label: str | None = None) -> None:
        """Append rows to the table."""
        self._write(self._writes(), _WriteBatch(df), label, superseded=())

    def append_new(self, df: DataFrame, id_column: str) -> None:
        """Append the rows whose ID is not already in the table."""
        self.append(
            df.join(self.read(), id_column, "left_anti") if self.exists() else df
        )

    def replace(self, df: DataFrame, label: str | None = None) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        self._write(self._writes(), _WriteBatch(df), label, superseded=None)

    def rewrite(
        self,
        keys_df: DataFrame,
        df: DataFrame,
        label: str | None = None,
        within: str | None = None,
    ) -> None:
        """Atomically delete the rows matched by ``lookup(keys_df)`` and insert ``df``.

        If all affected rows are in one partition, pass it as ``within`` to skip the partition sort.
        """
        writes = self._writes()
        affected_folders = []
        in_place_df = None
        if writes:
            manifest = self._content(writes)
            affected_folders = (
                manifest.folders.get(within, [])
                if within
                else manifest.folders_near(keys_df)
            )
        if affected_folders:
            existing_df = self._scan(manifest, affected_folders)
            can_broadcast = fits_broadcast(keys_df)
            retained_df = existing_df.join(
                F.broadcast(keys_df) if can_broadcast else keys_df,
                keys_df.columns,
                "left_anti",
            )
            # Existing rows stay clustered unless a shuffle join or repeated merges fragmented them.
            if can_broadcast and len(existing_df.inputFiles()) <= _MAX_PIECES * len(
                affected_folders
            ):
                in_place_df = retained_df.select(existing_df.columns)
            else:
                df = retained_df.select(existing_df.columns).unionByName(df)
        self._write(
            writes, _WriteBatch(df, in_place_df, within), label, set(affected_folders)
        )

    def compact(self) -> None:
        """Rewrite the whole table so that each partition is stored in a single directory."""
        self.replace(self.read())

    def compact_if_due(self) -> None:
        """Compact the recent directories of each partition fragmented by repeated appends."""
        writes, folders_to_compact = self._writes(), []
        manifest = self._content(writes)
        for folders in manifest.folders.values():
            if len(folders) > _MAX_PIECES:
                sizes = [
                    size_in_bytes(self.spark, f"{self.path}/{folder}")
                    for folder in folders
                ]
                while sizes and sum(sizes[1:]) < _COMPACTION_RATIO * sizes[0]:
                    folders, sizes = folders[1:], sizes[1:]
                folders_to_compact += folders
        if folders_to_compact:
            self._write(
                writes,
                _WriteBatch(self._scan(manifest, folders_to_compact)),
                None,
                set(folders_to_compact),
            )

    def superseded_folders(self) -> list[str]:
        """Return directories that ``read`` no longer uses, for a retention policy to expire.

        Deleting a directory also removes its label, so retain the one for a stream's latest batch.
        """
        writes = self._writes()
        active_writes = {
            folder.split("/")[0] for folder in self._content(writes).folders_near()
        }
        return [
            f"{self.path}/{name}" for name in writes[:-1] if name not in active_writes
        ]

    def _writes(self) -> list[str]:
        return list(
            filter(_WRITE_NAME_PATTERN.fullmatch, list_names(self.spark, self.path))
        )

    def _content(self, writes: list[str]) -> _Manifest:
        if not writes:
            raise FileNotFoundError(f"nothing to read in the table {self.path}")
        return _Manifest(
            **json.loads(
                read_text_file(self.spark, f"{self.path}/{writes[-1]}/{_MANIFEST_FILE}")
            )
        )

    def _scan(self, manifest: _Manifest, folders: Iterable[str]) -> DataFrame:
        schema = StructType.fromJson(manifest.schema)
        paths = (f"{self.path}/{folder}" for folder in folders)
        return self.spark.read.schema(schema).parquet(*paths).select(schema.names)

    def _write(
        self,
        writes: list[str],
        batch: _WriteBatch,
        label: str | None,
        superseded: Collection[str] | None,
    ) -> None:
        """Commit ``batch``, replacing the ``superseded`` directories (all of them if None)."""
        if label and label in map(_parse_write_label, writes):
            return
        partition_by, folders = self.partition_by, {}
        if writes and superseded is not None:
            _, partition_by, prev_folders = self._content(writes)
            retained = (
                (part, [f for f in prev_folders[part] if f not in superseded])
                for part in prev_folders
            )
            folders = {part: remaining for part, remaining in retained if remaining}
        version = int(writes[-1].partition("-")[0]) + 1 if writes else 0
        write_name = f"{version:09d}" + (f"-{label}" if label else "")
        output_df = self._arrange(batch, partition_by)
        with publishing(self.spark, f"{self.path}/{write_name}") as staging_path:
            if batch.within or not partition_by:
                output_df.drop(_PARTITION_COLUMN).write.parquet(staging_path)
                folders.setdefault(batch.within or "", []).append(write_name)
            else:
                output_df.write.partitionBy(_PARTITION_COLUMN).parquet(staging_path)
                for subfolder in list_names(self.spark, staging_path):
                    if part := subfolder.partition("=")[2]:
                        folders.setdefault(part, []).append(f"{write_name}/{subfolder}")
            manifest = _Manifest(
                output_df.drop(_PARTITION_COLUMN).schema.jsonValue(),
                partition_by,
                folders,
            )
            write_text_file(
                self.spark,
                f"{staging_path}/{_MANIFEST_FILE}",
                json.dumps(manifest._asdict()),
            )

    def _arrange(self, batch: _WriteBatch, partition_by: Partitioning) -> DataFrame:
        """Return the batch with a partition column, clustered and sorted if ``sort_by`` is set."""
        output_df = batch.new.withColumn(
            _PARTITION_COLUMN, _partition_name(partition_by)
        )
        if self.sort_by and partition_by:
            output_df = output_df.hint("rebalance", _PARTITION_COLUMN)
        if batch.in_place is not None:
            existing_df = batch.in_place.withColumn(
                _PARTITION_COLUMN, _partition_name(partition_by)
            )
            output_df = existing_df.unionByName(output_df)
        if self.sort_by:
            output_df = output_df.sortWithinPartitions(_PARTITION_COLUMN, *self.sort_by)
        return output_df


class KeyedTable(Table):
    """A table with one row per non-null key, partitioned by some key columns and sorted by all."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        partition_by: Partitioning | None = None,
    ):
        super().__init__(spark, path, partition_by, sort_by=keys)
        self.keys = list(keys)

    def read(self, near: DataFrame | None = None) -> DataFrame:
        return super().read(near).drop("_label")

    def written_as(self, label: str) -> DataFrame:
        return super().written_as(label).filter(F.col("_label") == label).drop("_label")

    def append(self, df: DataFrame, label: str | None = None) -> None:
        self.merge(df, label=label)

    def replace(self, df: DataFrame, label: str | None = None) -> None:
        super().replace(_with_write_label(df, label), label)

    def merge(
        self,
        upserts: DataFrame,
        deletes: DataFrame | None = None,
        label: str | None = None,
    ) -> None:
        """Delete the keys in ``deletes``, then apply ``upserts``, in a single atomic write.

        ``upserts`` must not contain duplicate keys.
        """
        committed_labels = self.labels()
        if not committed_labels:
            self.replace(upserts, label)
        elif label not in committed_labels:
            with cached(_with_write_label(upserts, label)) as labeled_df:
                keys_df = labeled_df.select(*self.keys)
                if deletes is not None:
                    keys_df = keys_df.union(deletes.select(*self.keys))
                self.rewrite(keys_df, labeled_df, label)


def _partition_name(partition_by: Partitioning) -> Column:
    return F.concat_ws("_", *map(F.expr, partition_by.values()))


def _parse_write_label(write: str) -> str:
    return write.partition("-")[2]


def _with_write_label(df: DataFrame, label: str | None) -> DataFrame:
    """Tag rows with their write label to distinguish them from unchanged rows a merge rewrites."""
    return df.withColumn("_label", F.lit(label).cast("string"))
