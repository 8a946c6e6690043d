"""Near-duplicate detection using SimHash and a meet-in-the-middle Hamming ball search.

Two fingerprints within Hamming distance ``r`` share a variant within ``ceil(r / 2)`` bits of both.
Each distinct fingerprint is therefore exploded into its Hamming ball of that radius, and edges are
found by shuffling on the variants. The number of fingerprints per variant is bounded by the ball
size (65 for ``r = 2``), regardless of how many duplicates the corpus contains.
"""

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from wattloom.llm.components import connected_components
from wattloom.llm.texts import deduplicate_by_key, row_key, sanitize_text
from wattloom.operators.skew import join_lookup
from wattloom.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_BITS = 64
_SEED = 42


def simhash(text: Column | str, shingle_size: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash: the bitwise majority of the XXH64 hashes of the word shingles.

    Only ASCII letters are lowercased. A text with fewer than ``shingle_size`` words is treated as
    a single shingle. Nulls and texts with no words hash to 0.
    """

    @F.arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        fingerprints = [
            _fingerprint(text.as_buffer().to_pybytes(), shingle_size) for text in texts
        ]
        return pa.array(fingerprints, pa.int64())

    return compute_fingerprints(sanitize_text(text))


def _fingerprint(text: bytes, shingle_size: int) -> int:
    words = text.lower().split()
    shingles = zip(*(words[offset:] for offset in range(min(shingle_size, len(words)))))
    hashes = b"".join(map(xxh64_digest, map(b" ".join, shingles), repeat(_SEED)))
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, _BITS)
    majority = bits.sum(axis=0, dtype=np.uint32) > len(bits) // 2
    return int.from_bytes(np.packbits(majority).tobytes(), signed=True)


def fingerprint_links(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return ``(fingerprint, hub)`` edges connecting all fingerprints within ``max_distance`` bits.

    Instead of being compared pairwise, fingerprints that share a variant are linked to the one
    nearest that variant (the hub). If any two are within ``max_distance`` via the variant, the hub
    is within ``max_distance`` of both. The result may contain duplicate edges.
    """
    masks = [
        sum(1 << bit for bit in flipped_bits)
        for num_flips in range((max_distance + 1) // 2 + 1)
        for flipped_bits in combinations(range(_BITS), num_flips)
    ]
    mask_array = F.lit(np.array(masks, np.uint64).view(np.int64))
    variants_df = (
        fingerprints.select("fingerprint")
        .distinct()
        .select("fingerprint", F.explode(mask_array).alias("mask"))
        .selectExpr("fingerprint ^ mask AS variant", "mask")
    )
    variant_window = Window.partitionBy("variant").orderBy(F.bit_count("mask"), "mask")
    hub_mask = F.first("mask").over(
        variant_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        variants_df.withColumn("hub_mask", hub_mask)
        .filter(F.expr("bit_count(mask ^ hub_mask)").between(1, max_distance))
        .selectExpr("variant ^ mask AS fingerprint", "variant ^ hub_mask AS hub")
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_size: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each ``(doc_id, text)`` row.

    ``component_id`` is the smallest ``doc_id`` in the connected component, and is null only if all
    of its IDs are null. Null and empty texts form one group. Duplicate rows are preserved.
    """
    grouped_df = _with_canonical_keys(docs, shingle_size, max_distance)
    return grouped_df.selectExpr(
        "key.doc_id", "fingerprint", "leader.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Keep exactly one full row per near-duplicate group, choosing the smallest ``doc_id``."""
    canonical_df = (
        _with_canonical_keys(docs, shingle_size, max_distance)
        .filter("key = leader")
        .select("key")
    )
    return (
        deduplicate_by_key(docs, row_key("text"))
        .join(canonical_df, "key", "left_semi")
        .select("row.*")
    )


def _with_canonical_keys(
    docs: DataFrame, shingle_size: int, max_distance: int
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``leader`` (the smallest key in its group)."""
    fingerprint = simhash("text", shingle_size).alias("fingerprint")
    fingerprints_df = materialize(
        docs.select(row_key("text").alias("key"), fingerprint)
    )
    components_df = connected_components(
        fingerprint_links(fingerprints_df, max_distance)
    ).toDF("fingerprint", "root")
    clustered_df = join_lookup(fingerprints_df, components_df, ["fingerprint"], "left")
    clustered_df = clustered_df.withColumn("root", F.coalesce("root", "fingerprint"))
    groups_df = clustered_df.groupBy("root").agg(
        F.min("key").alias("leader"), F.count("*").alias("n")
    )
    canonical_df = materialize(groups_df.filter("n > 1").drop("n"))
    joined_df = join_lookup(clustered_df, canonical_df, ["root"], "left")
    return joined_df.select(
        "key", "fingerprint", F.coalesce("leader", "key").alias("leader")
    )
