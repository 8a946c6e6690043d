"""Test chunk fingerprints against a byte-by-byte reference chunker and for shift resistance."""

import pytest
from xxhash import xxh3_64_intdigest

from tests.llm.corpus import documents, edge_case_documents, generate_text
from tests.support import create_df
from wattloom.llm.chunking import (
    GEAR,
    chunk_fingerprint,
    containment,
    fingerprint_to_hex,
)


def reference_chunks(text, target_size=32):
    data = (text or "").encode()
    chunks = []
    start = 0
    rolling_hash = 0
    gear = GEAR.tolist()
    for end, byte in enumerate(data, 1):
        rolling_hash = (2 * rolling_hash + gear[byte]) % 2**16
        size = end - start
        threshold = (
            2**16 // (2 * target_size) if size <= target_size else 2**17 // target_size
        )
        if (
            size >= 16
            and rolling_hash < threshold
            or size == 4 * target_size
            or end == len(data)
        ):
            chunks.append(data[start:end])
            start, rolling_hash = end, 0
    assert b"".join(chunks) == data
    return set(chunks)


def compute_containment(spark, pairs):
    pairs_df = create_df(
        spark, [(n, *pair) for n, pair in enumerate(pairs)], "n INT, a STRING, b STRING"
    )
    containment_col = containment(chunk_fingerprint("a"), chunk_fingerprint("b"))
    return [
        value for _, value in sorted(pairs_df.select("n", containment_col).collect())
    ]


@pytest.mark.parametrize("normal", [32, 256])
def test_edge_case_rows_match_reference_chunker(spark, normal):
    docs = (
        edge_case_documents(spark)
        .select("text")
        .union(documents(spark, ["a" * 3000]).select("text"))
    )
    hex_col = fingerprint_to_hex(chunk_fingerprint("text", normal))
    for text, actual in docs.select("text", hex_col).collect():
        chunks = [
            (xxh3_64_intdigest(c) >> 12, len(c)) for c in reference_chunks(text, normal)
        ]
        assert actual == "".join(
            f"{digest:013x}{size:03x}" for digest, size in sorted(chunks)
        )


def test_containment_is_weighted_by_length(spark):
    left = generate_text(1, 300) + generate_text(2, 200)
    right = generate_text(3, 50) + generate_text(1, 300)
    shared_chunks = reference_chunks(left) & reference_chunks(right)
    expected = sum(map(len, shared_chunks)) / sum(map(len, reference_chunks(left)))
    assert compute_containment(spark, [(left, right)]) == [pytest.approx(expected)]


def test_detects_shifted_passage_in_longer_text(spark):
    passage = generate_text("passage", 500)
    full_text = generate_text("before", 701) + passage + generate_text("after", 800)
    pairs = [
        (passage, full_text),
        (full_text, passage),
        (passage, generate_text(0, 900)),
    ]
    passage_in_text, text_in_passage, unrelated = compute_containment(spark, pairs)
    assert passage_in_text > 0.93 and 0.2 < text_in_passage < 0.3 and unrelated < 0.02


def test_empty_texts_and_tables(spark):
    assert compute_containment(
        spark, [(None, ""), ("", "x"), ("x", None), ("x", "x")]
    ) == [1, 0, 0, 1]
    assert documents(spark, []).select(chunk_fingerprint("text")).collect() == []
