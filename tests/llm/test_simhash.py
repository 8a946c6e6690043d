"""Test SimHash near-duplicate groups against brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpus import (
    ascii_lower,
    documents,
    read_input_rows,
    edge_case_documents,
    edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import data_dir, create_df, collect_sorted
from wattloom.llm import queries
from wattloom.llm.components import connected_components
from wattloom.llm.simhash import (
    drop_near_duplicates,
    fingerprint_links,
    near_duplicate_groups,
)


def reference_fingerprint(text):
    words = split_words(ascii_lower(text))
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_groups(fingerprints, max_distance=2):
    groups = {fingerprint: {fingerprint} for fingerprint in fingerprints}
    for left, right in combinations(list(groups), 2):
        if ((left ^ right) % 2**64).bit_count() <= max_distance:
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return groups


def expected_rows(rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    groups = reference_groups(fingerprint for _, fingerprint in fingerprints)
    return Counter(
        (
            i,
            fingerprint,
            min(
                (
                    j
                    for j, f in fingerprints
                    if f in groups[fingerprint] and j is not None
                ),
                default=None,
            ),
        )
        for i, fingerprint in fingerprints
    )


def test_query_matches_brute_force(spark):
    actual = queries.near_duplicates(spark, data_dir("sf0.01")).collect()
    rows = [(row["doc_id"], row["text"]) for row in read_input_rows("documents")]
    assert all(f == f"{int(f, 16):016x}" for _, f, _ in actual)
    assert Counter((i, int(f, 16), c) for i, f, c in actual) == expected_rows(rows)


def test_edge_case_rows_match_brute_force(either_session):
    actual = near_duplicate_groups(edge_case_documents(either_session)).collect()
    expected = expected_rows(row[:2] for row in edge_case_rows())
    assert Counter((i, f % 2**64, c) for i, f, c in actual) == expected


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 4])
def test_hamming_ball_components_match_brute_force(spark, distance):
    rng = random.Random(distance)
    fingerprints = [0, -1, -(2**63)]
    for _ in range(120):
        flip_mask = sum(1 << bit for bit in rng.sample(range(63), rng.randint(1, 5)))
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    edges_df = fingerprint_links(
        create_df(spark, zip(fingerprints), "fingerprint BIGINT"), distance
    )
    expected_roots = {
        f: min(group)
        for f, group in reference_groups(fingerprints, distance).items()
        if f > min(group)
    }
    assert dict(connected_components(edges_df).collect()) == expected_roots


def test_connected_components_handles_long_path_and_large_star_graphs(either_session):
    edges = (
        [(n, n + 1) for n in range(100)]
        + [(5000, n) for n in range(1000, 3000)]
        + [(7, 7)]
    )
    roots = dict(
        connected_components(
            create_df(either_session, edges, "a BIGINT, b BIGINT")
        ).collect()
    )
    assert Counter(roots.values()) == {0: 100, 1000: 2000}


def test_keeps_one_row_per_group(either_session):
    docs = edge_case_documents(either_session)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted(deduplicated_df.select("doc_id")) == [
        (None,),
        (-7,),
        (1,),
        (4,),
        (5,),
        (6,),
        (2**62,),
    ]


def test_drops_near_duplicates_and_keeps_distinct_texts(spark):
    text = generate_text("base", 20_000)
    docs = documents(
        spark, [text, text + " more", generate_text("other", 20_000), *[text] * 20]
    )
    assert collect_sorted(drop_near_duplicates(docs).select("doc_id")) == [(0,), (2,)]


def test_empty_table(spark):
    assert near_duplicate_groups(documents(spark, [])).count() == 0
