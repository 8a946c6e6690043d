"""Mix sources to target weights, producing shards equivalent to one global shuffle.

Each use of a document is one block of the mix. Each source is permuted by a hash and repeated until
it reaches its target, which sets its block quota. A binary tree then splits the quotas among the
output shards, with one multivariate hypergeometric draw per node. Each shard takes a contiguous
range of each source's permutation and shuffles only its own blocks. The plan carries no text.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattloom.llm.texts import deduplicate_by_key, row_key
from wattloom.sources.scratch import materialize

MAX_SOURCES = 100_000
SHARD_WORDS = 1_000_000

_WORD = r"[^\x20\x09-\x0D]+"

# NumPy's exact sampler needs fewer blocks than this. Beyond it, a normal approximation suffices.
_EXACT_DRAW_LIMIT = 10**9

# Number of rows on each side of a source's cutoff that may be swapped in or out of its last epoch.
_CUTOFF_ROWS = 64

Source = str | None
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]


class Mix(NamedTuple):
    """A plan for mixing sources.

    ``documents`` has each input row's ``doc_id``, ``source``, ``size``, ``source_size`` and
    ``target``. ``blocks`` has a ``shard`` and a ``position`` for each use of a document. The join
    keys are ``source_number`` and ``rank``.
    """

    documents: DataFrame
    blocks: DataFrame


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    volume: float = 1.0,
    max_epochs: float = 1.0,
    shard_words: int = SHARD_WORDS,
    seed: int = 0,
) -> Mix:
    """Plan a mix with ``volume`` times the word count of ``docs``.

    ``docs`` needs ``doc_id``, ``text`` and ``source`` columns. ``weights`` maps sources to weights
    (0 if missing), or is a callable that builds that mapping from the sources in code point order,
    null last. No source is used more than ``max_epochs`` times. Documents are never split, so a
    source misses its target by at most half a document, and by a few words if document sizes vary.

    Null is a valid source, null texts have no words, sources with no words are not sampled, and
    duplicate rows are all counted.
    """
    word_count = F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("long")
    key = row_key("text", "source").alias("key")
    doc_sizes = materialize(
        docs.select(key, "doc_id", "source", word_count.alias("size"))
    )
    totals = (
        doc_sizes.groupBy("source")
        .agg(F.sum("size"), F.count("*"))
        .take(MAX_SOURCES + 1)
    )
    if len(totals) > MAX_SOURCES:
        raise ValueError(f"there are more than {MAX_SOURCES} sources")
    totals.sort(key=lambda row: (row["source"] is None, row["source"]))
    source_sizes = {source: num_words for source, num_words, _ in totals}
    weights = weights(list(source_sizes)) if callable(weights) else weights
    targets = source_targets(source_sizes, weights, volume, max_epochs)

    sources = docs.sparkSession.createDataFrame(
        [(n, *row, float(targets[row["source"]])) for n, row in enumerate(totals)],
        "source_number long, name string, source_size long, source_rows long, target double",
    )
    joined = doc_sizes.join(
        F.broadcast(sources), F.col("source").eqNullSafe(F.col("name"))
    )
    permuted = materialize(_shuffle_within_source(joined.drop("name"), seed))
    documents = _refine_cutoffs(permuted)
    num_shards = max(1, math.ceil(sum(targets.values()) / shard_words))
    return Mix(documents, _place(documents, num_shards, seed))


def mix_usage(mix: Mix) -> DataFrame:
    """Return each input row's statistics and the number of words ``taken`` across all shards."""
    join_keys = ["source_number", "rank"]
    usage = mix.documents.join(
        mix.blocks.groupBy(*join_keys).count(), join_keys, "left"
    )
    words_taken = F.col("size") * F.coalesce("count", F.lit(0))
    return usage.select(
        "doc_id", "size", "source_size", "target", words_taken.alias("taken"), "source"
    )


def mixed_documents(docs: DataFrame, mix: Mix) -> DataFrame:
    """Return the rows of ``docs`` once per use, partitioned by shard and sorted by position."""
    sharded = deduplicate_by_key(docs, row_key("text", "source")).join(
        mix.blocks, "key"
    )
    return (
        sharded.repartition("shard")
        .sortWithinPartitions("shard", "position")
        .select("row.*")
    )


def source_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    volume: float,
    max_epochs: float,
) -> dict[Source, Fraction]:
    """Allocate target word counts by weight, redistributing any excess over ``max_epochs``."""
    if min(volume, max_epochs, *weights.values()) < 0:
        raise ValueError("weights, volume and max_epochs must not be negative")
    shares = {
        source: Fraction(weights[source]) for source in sizes if weights.get(source)
    }
    targets = dict.fromkeys(sizes, Fraction(0))
    words_left = Fraction(volume) * sum(sizes.values())
    weight_left = sum(shares.values())
    for source in sorted(shares, key=lambda source: sizes[source] / shares[source]):
        targets[source] = min(
            Fraction(max_epochs) * sizes[source],
            words_left * shares[source] / weight_left,
        )
        words_left = words_left - targets[source]
        weight_left = weight_left - shares[source]
    return targets


def shard_quota(
    quotas: np.ndarray, shard: int, num_shards: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a shard's starting block offset and block count for each source.

    Each tree node has its own seed, so shards traverse the tree independently yet consistently.
    """
    total = int(quotas.sum())
    offsets = np.zeros_like(quotas)
    low = 0
    high = num_shards
    while high - low > 1:
        middle = (low + high) // 2
        left_size = total * middle // num_shards - total * low // num_shards
        left_quotas = _draw_blocks(
            np.random.default_rng([seed, low, high]), quotas, left_size
        )
        if shard < middle:
            quotas, high = left_quotas, middle
        else:
            quotas = quotas - left_quotas
            offsets = offsets + left_quotas
            low = middle
    return offsets, quotas


def _draw_blocks(
    rng: np.random.Generator, quotas: np.ndarray, num_draws: int
) -> np.ndarray:
    remaining = int(quotas.sum())
    if remaining < _EXACT_DRAW_LIMIT:
        return rng.multivariate_hypergeometric(quotas, num_draws)
    counts = []
    for quota in quotas.tolist():
        p = quota / max(remaining, 1)
        stddev = math.sqrt(
            num_draws * p * (1 - p) * (remaining - num_draws) / max(remaining - 1, 1)
        )
        remaining -= quota
        sample = round(rng.normal(num_draws * p, stddev))
        counts.append(min(max(sample, num_draws - remaining, 0), quota, num_draws))
        num_draws -= counts[-1]
    return np.array(counts)


def _shuffle_within_source(df: DataFrame, seed: int) -> DataFrame:
    """Add each row's random ``rank`` within its source and the source's number of full ``epochs``.

    ``room`` is the word budget left when the final partial epoch reaches the row, and ``once_more``
    marks whether that epoch includes it. Running totals are computed within hash buckets
    (``stretch``) and then across them, so that no window partition holds much more than the square
    root of a source's row count.
    """
    sort_key = F.xxhash64("key", F.lit(seed))
    df = df.withColumns(
        {"lot": sort_key, "stretch": F.pmod(sort_key, F.ceil(F.sqrt("source_rows")))}
    )
    bucket_keys = ["source_number", "stretch"]
    source_window = Window.partitionBy("source_number").orderBy("stretch")
    bucket_offsets = df.groupBy(*bucket_keys).agg(
        (F.sum(F.count("*")).over(source_window) - F.count("*")).alias("rows_before"),
        (F.sum(F.sum("size")).over(source_window) - F.sum("size")).alias(
            "words_before"
        ),
    )
    bucket_window = Window.partitionBy(*bucket_keys).orderBy("lot", "key")
    running_window = bucket_window.rowsBetween(Window.unboundedPreceding, 0)
    preceding_words = (
        F.col("words_before") + F.sum("size").over(running_window) - F.col("size")
    )
    epochs = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    remaining_words = F.col("target") - epochs * F.col("source_size") - preceding_words
    return df.join(bucket_offsets, bucket_keys).select(
        *df.drop("lot", "stretch").columns,
        (F.col("rows_before") + F.row_number().over(bucket_window) - 1).alias("rank"),
        epochs.alias("epochs"),
        remaining_words.alias("room"),
        (F.col("size") / 2 < remaining_words).alias("once_more"),
    )


def _refine_cutoffs(permuted: DataFrame) -> DataFrame:
    """Reorder the rows around each source's final-epoch cutoff, then count each row's ``uses``.

    The selected rows still have the lowest ranks, but their total size is closer to the target.
    """

    def reorder(table: pa.Table) -> pa.Table:
        table = table.sort_by("rank")
        sizes, ranks, selected = (
            table[name].to_numpy() for name in ("size", "rank", "once_more")
        )
        selected = _approximate_subset_sum(sizes, selected, table["room"][0].as_py())
        order = np.argsort(~selected, kind="stable")
        result = table.take(order).drop_columns(["rank", "once_more"])
        return result.append_column("rank", [ranks]).append_column(
            "once_more", [selected[order]]
        )

    # Safe to broadcast: one row per source, so at most MAX_SOURCES rows.
    cutoffs = permuted.groupBy("source_number").agg(
        F.count_if("once_more").alias("border")
    )
    joined = permuted.join(F.broadcast(cutoffs), "source_number")
    near_cutoff = (F.col("rank") - F.col("border")).between(
        -_CUTOFF_ROWS, _CUTOFF_ROWS - 1
    )
    reordered = (
        joined.filter(near_cutoff)
        .groupBy("source_number")
        .applyInArrow(reorder, joined.schema)
    )
    uses = F.col("epochs") + F.col("once_more").cast("long")
    refined = (
        joined.filter(~near_cutoff).unionByName(reordered).withColumn("uses", uses)
    )
    return materialize(refined.drop("epochs", "room", "once_more", "border"))


def _approximate_subset_sum(
    sizes: np.ndarray, selected: np.ndarray, target: float
) -> np.ndarray:
    """Greedily add, remove or swap one item at a time while the sum gets closer to ``target``."""
    selected = selected.copy()
    while True:
        residual = target - sizes[selected].sum()
        included = np.flatnonzero(selected)
        excluded = np.flatnonzero(~selected)
        # The last row represents removing nothing, and the last column adding nothing.
        errors = abs(
            residual
            + np.append(sizes[included], 0)[:, None]
            - np.append(sizes[excluded], 0)
        )
        removed, added = np.unravel_index(errors.argmin(), errors.shape)
        if errors[removed, added] > abs(residual) - 0.5:
            return selected
        (
            selected[included[removed : removed + 1]],
            selected[excluded[added : added + 1]],
        ) = (False, True)


def _place(documents: DataFrame, num_shards: int, seed: int) -> DataFrame:
    block_counts = sorted(
        documents.groupBy("source_number").agg(F.sum("uses")).collect()
    )
    quotas = np.array([num_blocks for _, num_blocks in block_counts], np.int64)
    blocks = (
        documents.filter("uses > 0")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("uses") - 1)))
        .selectExpr(
            "key", "source_number", "rank", "epoch * source_rows + rank AS block"
        )
    )
    join_keys = ["source_number", "block"]
    window = Window.partitionBy("shard").orderBy(
        F.xxhash64(*join_keys, F.lit(seed)), *join_keys
    )
    # Without the hint, Spark would size the assignments by their few input rows and broadcast them.
    sharded = blocks.join(
        _assign_shards(documents.sparkSession, quotas, num_shards, seed).hint("merge"),
        join_keys,
    )
    return sharded.withColumn("position", F.row_number().over(window) - 1)


def _assign_shards(
    spark: SparkSession, quotas: np.ndarray, num_shards: int, seed: int
) -> DataFrame:
    """Assign each ``block`` of each source to a ``shard``."""

    def expand_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch["id"].to_pylist():
                offsets, counts = shard_quota(quotas, shard, num_shards, seed)
                sources = np.repeat(np.arange(len(counts)), counts)
                blocks = (offsets + counts - np.cumsum(counts))[sources] + np.arange(
                    len(sources)
                )
                columns = [np.full(len(sources), shard), sources, blocks]
                yield pa.record_batch(columns, ["shard", "source_number", "block"])

    return spark.range(num_shards).mapInArrow(
        expand_shards, "shard long, source_number long, block long"
    )
