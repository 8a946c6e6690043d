"""Score documents by their probability under a PPM model and a baseline unigram word model.

Both models are unpruned count tables over all training texts, so they grow with the corpus. A
bounded number of the most frequent tokens are broadcast and scored map-side. All other tokens are
joined with the count tables. This avoids shuffling either the texts or the hot keys.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattloom.llm.ppm import ORDERS, byte_grams, log_probabilities
from wattloom.llm.texts import to_list_array, split_words, text_slices, sanitize_text
from wattloom.sources.scratch import materialize

ORDER = 4
BROADCAST_TOKENS = 600_000

# Longer words are never broadcast, so the token limit also bounds the broadcast size in bytes.
_BROADCAST_WORD_BYTES = 64

_SMOOTHING = 0.5
_SLICE_BYTES = 3 * 2**20

_Splitter = Callable[[pa.Array], pa.ListArray]


@dataclass(frozen=True)
class LanguageModel:
    """The ``count`` of each ``token``, for byte n-grams and for words. Both tables can be saved."""

    order: int
    grams: DataFrame
    words: DataFrame


def fit_language_model(docs: DataFrame, order: int = ORDER) -> LanguageModel:
    """Count the byte n-grams and words in the ``text`` column, after ASCII lower-casing.

    ``order`` is the maximum context length in bytes. Null texts are treated as empty.
    """
    if order not in ORDERS:
        raise ValueError(f"order must be {ORDERS[0]} to {ORDERS[-1]}")
    gram_counts = _count_tokens(docs, partial(byte_grams, order=order), "long")
    return LanguageModel(order, gram_counts, _count_tokens(docs, split_words, "string"))


def score_texts(
    docs: DataFrame, model: LanguageModel, broadcast_tokens: int = BROADCAST_TOKENS
) -> DataFrame:
    """Score each row of ``doc_id`` and ``text``, including rows with duplicate or null ids.

    ``score`` is the PPM log10 probability of the text's bytes and end marker, and ``bits_per_byte``
    is the code length per symbol. ``base_score`` is the log10 probability of the text's
    ``n_tokens`` tokens (its words plus an end marker) under add-one-half smoothing. ``n_known``
    counts those seen in training, and ``train_tokens`` is the total number of training tokens.

    Null texts are treated as empty, and an untrained PPM model is uniform over bytes.
    ``broadcast_tokens`` only affects the query plan.
    """
    word_stats = model.words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*"))
    train_tokens, vocab_size = word_stats.first()
    log_total = math.log10(train_tokens + _SMOOTHING * (vocab_size + 1))
    word_log_prob = (
        F.log10(F.coalesce("count", F.lit(0)) + _SMOOTHING) - log_total
    ).alias("value")

    short_words = model.words.filter(F.octet_length("token") <= _BROADCAST_WORD_BYTES)
    common_words = _most_frequent(short_words, broadcast_tokens).select(
        "token", word_log_prob
    )
    score_grams = partial(log_probabilities, model.grams, order=model.order)
    common_grams = score_grams(_most_frequent(model.grams, broadcast_tokens))
    partial_scores = materialize(
        docs.select(
            "doc_id",
            _sum_token_values(common_words, split_words).alias("words"),
            _sum_token_values(
                common_grams, partial(byte_grams, order=model.order)
            ).alias("grams"),
        ).withColumn("row", F.monotonically_increasing_id())
    )

    rare_words = partial_scores.select(
        "row", F.explode("words.unlisted").alias("token")
    )
    rare_word_sums = (
        rare_words.join(model.words, "token", "left")
        .groupBy("row")
        .agg(
            F.sum(word_log_prob).alias("word_rest"),
            F.count_if(F.isnull("count")).alias("unknown"),
        )
    )
    rare_grams = partial_scores.select(
        "row", F.explode("grams.unlisted").alias("token")
    )
    rare_gram_sums = (
        rare_grams.join(score_grams(rare_grams), "token")
        .groupBy("row")
        .agg(F.sum("value").alias("gram_rest"))
    )
    joined = partial_scores.join(rare_word_sums, "row", "left").join(
        rare_gram_sums, "row", "left"
    )
    score = F.col("grams.total") + F.col("gram_rest")
    return joined.fillna(0, ["word_rest", "unknown", "gram_rest"]).select(
        "doc_id",
        F.col("words.size").alias("n_tokens"),
        (F.col("words.size") - F.col("unknown")).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("words.total") + F.col("word_rest")).alias("base_score"),
        score.alias("score"),
        (-score * math.log2(10) / F.col("grams.size")).alias("bits_per_byte"),
    )


def _token_lists(texts: pa.Array, tokenize: _Splitter) -> Iterator[pa.ListArray]:
    for text_slice in text_slices(texts, _SLICE_BYTES):
        yield tokenize(pc.ascii_lower(texts[text_slice]))
        # Arrow would otherwise retain the memory used by each slice's hash tables.
        pa.default_memory_pool().release_unused()


def _count_tokens(docs: DataFrame, tokenize: _Splitter, token_type: str) -> DataFrame:
    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tokens in _token_lists(batch["text"], tokenize):
                yield pa.record_batch(
                    pc.value_counts(tokens.flatten()).flatten(), ["token", "n"]
                )

    counts = docs.select(sanitize_text().alias("text")).mapInArrow(
        count_batches, f"token {token_type}, n long"
    )
    return materialize(counts.groupBy("token").agg(F.sum("n").alias("count")))


def _most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """Return at most ``limit`` rows with the highest counts, using a histogram to avoid a sort."""
    bucket = F.floor(4 * F.log2("count"))
    for bucket_id, size in sorted(
        counts.groupBy(bucket).agg(F.count("*")).collect(), reverse=True
    ):
        limit -= size
        if limit < 0:
            return counts.filter(bucket > bucket_id)
    return counts


def _sum_token_values(lookup_df: DataFrame, tokenize: _Splitter) -> Column:
    """Sum each text's token values using a broadcast lookup table.

    Returns a struct of the token count (``size``), the summed value of the matched tokens
    (``total``) and the unmatched tokens (``unlisted``).
    """
    lookup_bc = lookup_df.sparkSession.sparkContext.broadcast(
        lookup_df.toArrow().combine_chunks()
    )
    token_type = lookup_df.schema["token"].dataType.simpleString()

    def summarise(token_lists: pa.ListArray) -> pa.StructArray:
        tokens = token_lists.flatten()
        offsets = token_lists.offsets.to_numpy().astype(np.int64)
        indices = pc.index_in(tokens, lookup_bc.value["token"]).fill_null(-1).to_numpy()
        totals = np.add.reduceat(
            np.append(lookup_bc.value["value"], 0.0)[indices], offsets[:-1]
        )
        missing = np.flatnonzero(indices < 0)
        unmatched = to_list_array(
            tokens.take(missing), np.diff(np.searchsorted(missing, offsets))
        )
        fields = [np.diff(offsets), totals, unmatched]
        return pa.StructArray.from_arrays(fields, ["size", "total", "unlisted"])

    @F.arrow_udf(f"size long, total double, unlisted array<{token_type}>")
    def sum_values(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [summarise(tokens) for tokens in _token_lists(texts, tokenize)]
        )

    return sum_values(sanitize_text())
