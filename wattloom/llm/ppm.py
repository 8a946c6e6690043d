"""A pretrained byte-level PPM model with escape method D, symbol exclusion and update exclusion.

A *gram* is a context and the byte that follows it, packed into one integer, oldest byte first. The
model is the count table of the highest-order grams; lower orders are derived from it. The trie
branches on a context's last byte first, so backing off as far as order 2 stays within one subtree.
Subtrees are hash-partitioned across tasks, and only the 65,536 bigram counts are shared.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.llm.texts import to_list_array

ORDERS = range(2, 7)

# This byte never occurs in UTF-8. It marks the end of each text and pads the initial context.
BOUNDARY = b"\xff"

_GRAMS_PER_TASK = 100_000


class _TrieLevel(NamedTuple):
    """One level of the trie. Grams are sorted, so the symbols of each context are contiguous."""

    grams: np.ndarray
    counts: np.ndarray

    def count(self, grams: np.ndarray) -> np.ndarray:
        return self._totals(grams, grams + 1, self.counts)[0]

    def in_context(
        self, grams: np.ndarray, values: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sum of ``values`` and the distinct symbol count for each gram's context."""
        return self._totals(grams & ~0xFF, (grams | 0xFF) + 1, values)

    def _totals(
        self, low: np.ndarray, high: np.ndarray, values: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        start = np.searchsorted(self.grams, low)
        stop = np.searchsorted(self.grams, high)
        prefix_sums = np.append(0, np.cumsum(values))
        return prefix_sums[stop] - prefix_sums[start], stop - start


def byte_grams(texts: pa.Array, order: int) -> pa.ListArray:
    """Return each text's packed grams: one per byte and one for the end marker."""
    padding = BOUNDARY * order
    data = np.frombuffer(
        padding.join([b"", *texts.cast(pa.binary()).to_pylist(), b""]), np.uint8
    )
    size = len(data) - order
    grams = data[:size].astype(np.int64)
    for shift in range(1, order + 1):
        grams <<= 8
        grams |= data[shift : shift + size]
    lengths = pc.binary_length(texts).to_numpy()
    is_valid = np.ones(size, bool)
    is_valid[np.cumsum(lengths + order)[:, None] - np.arange(1, order)] = False
    return to_list_array(grams[is_valid], lengths + 1)


def log_probabilities(counts: DataFrame, wanted: DataFrame, order: int) -> DataFrame:
    """Return ``token`` and its log10 probability as ``value`` for each distinct gram in ``wanted``.

    ``counts`` holds the training ``count`` of each ``token``, a gram of the given order.
    """
    trigrams = counts.select(
        F.col("token").bitwiseAND(_mask(2)).alias("gram")
    ).distinct()
    bigrams = trigrams.groupBy(F.col("gram").bitwiseAND(_mask(1)).alias("gram")).count()
    bigram_level = _TrieLevel(
        *(column.to_numpy() for column in bigrams.toArrow().sort_by("gram").columns)
    )

    def score_subtrees(table: pa.Table) -> pa.Table:
        table = table.sort_by("token")
        grams = table["token"].to_numpy()
        freqs = table["count"].to_numpy()
        levels = {
            order: _TrieLevel(grams[freqs > 0], freqs[freqs > 0]),
            1: bigram_level,
        }
        for depth in (*range(order - 1, 1, -1), 0):
            suffixes = levels[depth + 1].grams & _mask(depth)
            levels[depth] = _TrieLevel(*np.unique(suffixes, return_counts=True))
        return pa.table(
            {
                "token": grams[freqs == 0],
                "value": _score_with_backoff(grams[freqs == 0], levels),
            }
        )

    num_tasks = max(1, math.ceil((counts.count() + wanted.count()) / _GRAMS_PER_TASK))
    subtree = F.shiftright("token", 8).bitwiseAND(0xFFFF)
    query_grams = wanted.select(
        "token", F.lit(0).cast("long").alias("count")
    ).distinct()
    partitioned = counts.unionByName(query_grams).withColumn(
        "task", F.pmod(F.xxhash64(subtree), F.lit(num_tasks))
    )
    return partitioned.groupBy("task").applyInArrow(
        score_subtrees, "token long, value double"
    )


def _mask(order: int) -> int:
    return 256 ** (order + 1) - 1


def _score_with_backoff(grams: np.ndarray, levels: dict[int, _TrieLevel]) -> np.ndarray:
    """Return log10 probabilities, backing off to shorter contexts until one contains the symbol.

    Symbols seen in the previous context are excluded; these include those of all longer contexts.
    """
    probs = np.ones(len(grams))
    pending = np.arange(len(grams))
    for depth in sorted(levels, reverse=True):
        level = levels[depth]
        suffixes = grams[pending] & _mask(depth)
        total, num_symbols = level.in_context(suffixes, level.counts)
        if higher_level := levels.get(depth + 1):
            suffix_counts = level.count(higher_level.grams & _mask(depth))
            excluded = higher_level.in_context(
                grams[pending] & _mask(depth + 1), suffix_counts
            )
            total = total - excluded[0]
            num_symbols = num_symbols - excluded[1]
        count = level.count(suffixes)
        level_probs = np.where(count > 0, 2 * count - 1, num_symbols) / np.maximum(
            2 * total, 1
        )
        probs[pending] *= np.where(total > 0, level_probs, 1.0)
        pending = pending[count == 0]
    probs[pending] /= 256 - len(levels[0].grams)
    return np.log10(probs)
