"""Helpers for reading text columns in Spark and processing them in size-bounded Arrow batches."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def sanitize_text(column: Column | str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD so the text decodes safely."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def row_key(*columns: str) -> Column:
    """Build a composite key from ``doc_id`` and a hash of ``columns``.

    The hash distinguishes documents with duplicate or null IDs. Keys sort by ID, nulls last.
    """
    key = F.struct(F.isnull("doc_id"), "doc_id", F.xxhash64(*columns))
    # Match the exact type of a key read back from storage; a cast in a later join would add a shuffle.
    return key.cast("struct<nameless: boolean, doc_id: bigint, digest: bigint>")


def deduplicate_by_key(docs: DataFrame, key: Column) -> DataFrame:
    """Keep one record per ``key``, nesting all columns in a ``row`` struct to avoid name clashes."""
    return docs.select(key.alias("key"), F.struct("*").alias("row")).dropDuplicates(
        ["key"]
    )


def text_slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Return contiguous row slices of at most ``max_bytes``, not counting each one's first text."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    split_indices = np.flatnonzero(np.diff(end_offsets // max_bytes)) + 1
    return (
        slice(*bounds) for bounds in pairwise([0, *split_indices.tolist(), len(texts)])
    )


@contextmanager
def small_batches(spark: SparkSession, max_bytes: int) -> Iterator[None]:
    """Temporarily limit Arrow batches sent to Python to about ``max_bytes`` to save buffer memory."""
    previous_limit = spark.conf.get(_BATCH_BYTES)
    spark.conf.set(_BATCH_BYTES, max_bytes)
    try:
        yield
    finally:
        spark.conf.set(_BATCH_BYTES, previous_limit)


def split_words(texts: pa.Array) -> pa.ListArray:
    """Split each text on ASCII whitespace, appending an empty string as an end-of-text sentinel."""
    padded = pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
    return pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(padded))


def to_list_array(
    values: np.ndarray | pa.Array, lengths: np.ndarray | list[int]
) -> pa.ListArray:
    """Split ``values`` into consecutive lists with the given ``lengths``."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
