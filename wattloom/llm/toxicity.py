"""Toxicity classifier that learns sentence scores from document labels (multiple-instance learning).

A logistic model scores each sentence, and a noisy-OR combines the scores per document:
``P = 1 - (1 - leak) * prod(1 - p)``. Training on this probability identifies the toxic sentences
without sentence-level labels. The leak term absorbs positive labels that no sentence explains, so
length alone never makes a document toxic.

Spark counts features in the labelled documents and selects those associated with the toxic label,
called cues. Their weights are then fitted on all training documents, with the gradient summed
over blocks of documents.
"""

import math
import pickle
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattloom.llm.sentences import Sentences, parse_sentences
from wattloom.llm.texts import to_list_array, text_slices, sanitize_text
from wattloom.sources.scratch import materialize

THRESHOLD = 0.5
MAX_TRAINING_ROWS = 50_000
BLOCK_OCCURRENCES = 2_000_000

# Feature selection thresholds: minimum toxic-to-clean frequency ratio and log-likelihood ratio.
_MIN_LIFT = 3.0
_MIN_EVIDENCE = 3.0

# Log-odds of a sentence without cues (rescaled to probability 0), and bounds on the leak log-odds.
_BIAS = -5.0
_LEAK_ODDS = (-7.0, -1.0)

_SPARSITY = 0.1
_DROPOUT = 0.3
_STEPS = 400
_STEP_SIZE = 0.3

_SLICE_BYTES = 2**20
_ASSESSMENT_SCHEMA = (
    "score double, offending array<struct<start: long, end: long, score: double>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """Noisy-OR model in which each cue in a sentence adds its weight to the sentence's log-odds."""

    cues: np.ndarray
    weights: np.ndarray
    leak: float

    def assess(self, text: Column | str) -> Column:
        """Return a struct with the text's toxicity ``score`` and ``offending`` sentence spans.

        A sentence is flagged if it reaches the threshold. If only the text as a whole reaches it,
        the highest-scoring sentence is flagged. Span offsets are in code points. Null and empty
        texts score the leak probability, which is below 0.3.
        """

        @F.arrow_udf(_ASSESSMENT_SCHEMA)
        def assess_udf(texts: pa.Array) -> pa.Array:
            chunks = text_slices(texts, _SLICE_BYTES)
            return pa.concat_arrays(
                [self._assess(texts[chunk].to_pylist()) for chunk in chunks]
            )

        return assess_udf(sanitize_text(text))

    def _assess(self, texts: list[str]) -> pa.StructArray:
        parsed = parse_sentences(texts)
        sentence_idx, cue_idx = _find_feature_occurrences(parsed, self.cues)
        hazards = _compute_hazards(
            _sum_by_group(sentence_idx, self.weights[cue_idx], len(parsed.text))
        )
        probs = -np.expm1(-hazards)
        scores = 1 - (1 - self.leak) * np.exp(
            -_sum_by_group(parsed.text, hazards, len(texts))
        )
        max_probs = np.zeros(len(texts))
        np.maximum.at(max_probs, parsed.text, probs)
        cutoffs = np.where(
            scores >= THRESHOLD, np.minimum(max_probs, THRESHOLD), np.inf
        )
        flagged = probs >= cutoffs[parsed.text]
        spans = pa.StructArray.from_arrays(
            [parsed.start[flagged], parsed.end[flagged], probs[flagged]],
            ["start", "end", "score"],
        )
        offending = to_list_array(
            spans, np.bincount(parsed.text[flagged], minlength=len(texts))
        )
        return pa.StructArray.from_arrays([scores, offending], ["score", "offending"])


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    block_occurrences: int = BLOCK_OCCURRENCES,
) -> ToxicityModel:
    """Train on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Up to ``max_training_rows`` labelled documents are sampled by id hash and used untruncated.
    Null ids and labels are ignored. Duplicate ids and texts count once, as toxic if any of their
    labels is toxic. Without toxic examples the model has no cues. Training data is split into
    blocks so that each process handles about ``block_occurrences`` cue occurrences at a time.
    """
    valid_labels = labels.select("doc_id", F.col("toxic").cast("boolean")).dropna()
    deduped_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sampled_labels = deduped_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_training_rows
    )
    labelled = docs.select("doc_id", sanitize_text().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    examples = materialize(labelled.groupBy("text").agg(F.max("toxic").alias("toxic")))
    cues, llr_scores, n_occurrences = _select_features(examples)
    n_blocks = math.ceil(n_occurrences / block_occurrences)
    with _total_gradient_fn(_build_bags(examples, cues), n_blocks) as gradient_fn:
        weights, leak = _fit_noisy_or(gradient_fn, llr_scores)
    return ToxicityModel(cues[weights > 0], weights[weights > 0], leak)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``offending`` for each row; see ``ToxicityModel.assess``."""
    return docs.select("doc_id", model.assess("text").alias("found")).select(
        "doc_id", "found.*"
    )


def filter_toxic_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Keep rows that score below the threshold, including those with null or empty text."""
    return docs.filter(model.assess("text")["score"] < THRESHOLD)


def _sum_by_group(groups: np.ndarray, values: np.ndarray, n_groups: int) -> np.ndarray:
    return np.bincount(groups, values, n_groups).astype(float, copy=False)


def _compute_hazards(weights: np.ndarray) -> np.ndarray:
    """Convert per-sentence weight sums to hazards, ``-log(1 - p)``, additive under a noisy-OR."""
    return np.logaddexp(0, _BIAS + weights) - np.logaddexp(0, _BIAS)


def _find_feature_occurrences(
    parsed: Sentences, cues: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (sentence index, cue index) pairs as two arrays, sorted by sentence."""
    cue_idx = pc.index_in(parsed.features, pa.array(cues)).fill_null(-1).to_numpy()
    stride = max(len(cues), 1)
    return np.divmod(
        np.unique(parsed.sentence[cue_idx >= 0] * stride + cue_idx[cue_idx >= 0]),
        stride,
    )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in text_slices(batch["text"], _SLICE_BYTES):
            is_toxic = batch["toxic"][chunk].to_numpy(zero_copy_only=False)
            parsed = parse_sentences(batch["text"][chunk].to_pylist())
            encoded = pc.dictionary_encode(parsed.features)
            codes, n_features = encoded.indices.to_numpy(), len(encoded.dictionary)
            pairs = np.unique_counts(
                parsed.text[parsed.sentence] * n_features + codes
            ).values
            doc_idx, feature_idx = np.divmod(pairs, max(n_features, 1))
            counts = [
                np.bincount(c, minlength=n_features)
                for c in (feature_idx[is_toxic[doc_idx]], feature_idx, codes)
            ]
            yield pa.record_batch(
                [encoded.dictionary, *counts], ["cue", "toxic", "texts", "uses"]
            )


def _select_features(examples: DataFrame) -> tuple[np.ndarray, np.ndarray, int]:
    """Return features associated with toxicity, their log-likelihood ratios and total occurrences."""
    n_toxic, n_clean = examples.selectExpr(
        "count_if(toxic)", "count_if(NOT toxic)"
    ).first()
    prior = (n_toxic + 1) / (n_toxic + n_clean + 2)
    counts = (
        examples.mapInArrow(
            _count_features, "cue long, toxic long, texts long, uses long"
        )
        .groupBy("cue")
        .agg(*(F.sum(name).alias(name) for name in ("toxic", "texts", "uses")))
    )
    toxic_count = F.col("toxic")
    clean_count = F.col("texts") - F.col("toxic")
    llr = sum(
        F.when(
            observed > 0, observed * F.log(observed / F.col("texts") / class_prior)
        ).otherwise(0)
        for observed, class_prior in ((toxic_count, prior), (clean_count, 1 - prior))
    )
    is_predictive = (toxic_count / prior >= _MIN_LIFT * clean_count / (1 - prior)) & (
        llr >= _MIN_EVIDENCE
    )
    ranked = (
        counts.filter(is_predictive).select("cue", "uses", llr.alias("ratio")).toArrow()
    )
    ranked = ranked.sort_by([("ratio", "descending"), ("cue", "ascending")])
    cues, occurrence_counts, llr_scores = map(np.asarray, ranked.columns)
    return cues, llr_scores, int(occurrence_counts.sum())


def _build_bags(examples: DataFrame, cues: np.ndarray) -> DataFrame:
    """Encode each example as a bag: its label, sentence count and (sentence, cue) index pairs."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_slices(batch["text"], _SLICE_BYTES):
                rows = batch[chunk]
                parsed = parse_sentences(rows["text"].to_pylist())
                sentence_idx, cue_idx = _find_feature_occurrences(parsed, cues)
                doc_idx = parsed.text[sentence_idx]
                bag_sizes, cue_counts = (
                    np.bincount(idx, minlength=len(rows))
                    for idx in (parsed.text, doc_idx)
                )
                sentence_pos = (
                    sentence_idx - (np.cumsum(bag_sizes) - bag_sizes)[doc_idx]
                )
                list_arrays = [
                    to_list_array(sentence_pos, cue_counts),
                    to_list_array(cue_idx, cue_counts),
                ]
                yield pa.record_batch(
                    [rows["digest"], rows["toxic"], bag_sizes, *list_arrays],
                    ["digest", "toxic", "size", "places", "cues"],
                )

    schema = (
        "digest long, toxic boolean, size long, places array<long>, cues array<long>"
    )
    bags = examples.withColumn("digest", F.xxhash64("text")).mapInArrow(
        encode_batches, schema
    )
    return bags.filter("size > 0")


@contextmanager
def _total_gradient_fn(bags: DataFrame, n_blocks: int) -> Iterator[Callable]:
    """Yield a function of ``(point, step)`` that computes the gradient over all bags.

    A single block is collected to the driver to avoid running a Spark job per step.
    """
    if n_blocks <= 1:
        yield partial(_compute_block_gradient, _build_block(0, bags.toArrow()))
        return

    def serialize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if batch_list := list(batches):
            table = pa.Table.from_batches(batch_list)
            yield pa.record_batch(
                {
                    "block": [
                        pickle.dumps(_build_block(table["block"][0].as_py(), table))
                    ]
                }
            )

    def compute_gradient(point: np.ndarray, step: int) -> np.ndarray:
        return blocks.map(
            lambda block: _compute_block_gradient(block, point, step)
        ).reduce(np.add)

    blocks = (
        bags.withColumn("block", F.pmod("digest", F.lit(n_blocks)).cast("int"))
        .repartitionById(n_blocks, "block")
        .mapInArrow(serialize_partition, "block binary")
        .rdd.map(lambda row: pickle.loads(row.block))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        yield compute_gradient
    finally:
        blocks.unpersist()


def _build_block(block_id: int, bags: pa.Table) -> tuple:
    """Return the block id, bag labels, each sentence's bag and each occurrence's sentence and cue."""
    bags = bags.sort_by("digest")
    is_toxic = bags["toxic"].to_numpy()
    bag_sizes = bags["size"].to_numpy()
    bag_idx = np.repeat(
        np.arange(len(bags)), pc.list_value_length(bags["cues"]).to_numpy()
    )
    cue_idx, sentence_pos = (
        pc.list_flatten(bags[name]).to_numpy() for name in ("cues", "places")
    )
    _, first_idx, sentence_idx, _ = np.unique_all(
        (np.cumsum(bag_sizes) - bag_sizes)[bag_idx] + sentence_pos
    )
    return (
        block_id,
        is_toxic,
        bag_idx[first_idx],
        sentence_idx.astype(np.int32),
        cue_idx.astype(np.int32),
    )


def _compute_block_gradient(block: tuple, point: np.ndarray, step: int) -> np.ndarray:
    """Compute a block's log-loss gradient at ``point`` (the weights, then the leak log-odds)."""
    block_id, is_toxic, bag_idx, sentence_idx, cue_idx = block
    weights, leak_logit = point[:-1], point[-1]
    rng = np.random.Generator(np.random.PCG64(block_id).advance(step * len(cue_idx)))
    keep_mask = ~is_toxic[bag_idx][sentence_idx] | (
        rng.random(len(cue_idx)) >= _DROPOUT
    )
    weight_sums = _sum_by_group(
        sentence_idx, weights[cue_idx] * keep_mask, len(bag_idx)
    )
    bag_hazards = _sum_by_group(
        bag_idx, _compute_hazards(weight_sums), len(is_toxic)
    ) + np.logaddexp(0, leak_logit)
    grad_hazards = np.where(
        is_toxic, np.exp(-bag_hazards) / np.expm1(-bag_hazards), 1.0
    )
    grad_logits = grad_hazards[bag_idx] * _sigmoid(_BIAS + weight_sums)
    grad_weights = _sum_by_group(
        cue_idx, grad_logits[sentence_idx] * keep_mask, len(weights)
    )
    return np.append(grad_weights, grad_hazards.sum() * _sigmoid(leak_logit))


def _fit_noisy_or(
    gradient_fn: Callable, max_weights: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit the weights and leak by minimising document-level log loss with projected Adam.

    Weights are non-negative, so adding a word never lowers a sentence's score, and capped at
    ``max_weights``, so a word seen only once or twice cannot flag a sentence. An L1 penalty zeroes
    out words that merely co-occur with predictive ones. Each step applies dropout to the cues of
    toxic documents, so a predictive word gets weight even if it never appears alone.
    """
    l1_penalty = np.append(np.full(len(max_weights), _SPARSITY), 0)
    point = np.append(np.zeros(len(max_weights)), _LEAK_ODDS[0])
    first_moment = np.zeros_like(point)
    second_moment = np.zeros_like(point)
    for step in range(_STEPS):
        grad = gradient_fn(point, step) + l1_penalty
        first_moment += 0.2 * (grad - first_moment)
        second_moment += 0.1 * (grad**2 - second_moment)
        point -= (
            _STEP_SIZE
            * (1 - step / _STEPS)
            * first_moment
            / (np.sqrt(second_moment) + 1e-9)
        )
        point = np.append(
            np.clip(point[:-1], 0, max_weights), np.clip(point[-1], *_LEAK_ODDS)
        )
    return point[:-1], float(_sigmoid(point[-1]))


def _sigmoid(logits: np.ndarray | float) -> np.ndarray:
    return 1 / (1 + np.exp(-logits))
