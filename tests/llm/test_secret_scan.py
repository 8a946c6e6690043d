"""Test secret scanning against a Python regex reference. All credentials are synthetic."""

import hashlib
import random
import re
import string

import pytest

from tests.llm.corpus import (
    documents,
    read_input_rows,
    edge_case_documents,
    edge_case_rows,
)
from tests.support import data_dir, create_df, collect_sorted
from wattloom.llm import queries
from wattloom.llm.secret_scan import fit_secret_model, redact_secrets, scan_secrets

ASSIGNMENT_PATTERN = r"""(?ia)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 8),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]

FRAGMENTS = [
    *(
        "token",
        "PassWord",
        "api_key",
        "to\N{KELVIN SIGN}en",
        "=",
        "=",
        ": ",
        " = '",
        '"',
        " ",
    ),
    *(
        "\n",
        "AKIA",
        "X7" * 6,
        "ab12" * 4,
        "ab12" * 8,
        "short",
        "é",
        "\N{GRINNING FACE}",
    ),
]


def plain_spans(text, secret_only=False):
    spans = [
        (match.start(group if secret_only else 0), rule_index, kind, match.end(group))
        for rule_index, (kind, pattern, group, min_length) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def collect_spans(docs, model):
    rows = scan_secrets(docs, model).orderBy("doc_id").collect()
    return [[(span.kind, span.start, span.end) for span in row.spans] for row in rows]


@pytest.fixture(scope="module")
def jumbles():
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 60))) for _ in range(500)]
    return [*texts, None, "token=token: abcdefgh", "é token=abcdefgh\n" * 30_000]


@pytest.fixture(scope="module")
def rules_only(spark):
    invalid_rows = [(None, True), ("é", False)]
    return fit_secret_model(
        create_df(spark, invalid_rows, "token STRING, is_secret BOOLEAN")
    )


@pytest.fixture(scope="module")
def model(spark):
    return queries.secret_model(queries.read_corpus_table(spark, data_dir("sf0.01")))


def test_rule_spans_match_python_reference(spark, jumbles, rules_only):
    assert collect_spans(documents(spark, jumbles), rules_only) == list(
        map(plain_spans, jumbles)
    )


def test_redaction_replaces_exactly_the_secret_characters(spark, jumbles, rules_only):
    def redact(text):
        characters = list(text)
        for _, start, end in plain_spans(text, secret_only=True):
            characters[start:end] = "#" * (end - start)
        return re.sub("#+", "[SECRET]", "".join(characters))

    actual = collect_sorted(
        redact_secrets(documents(spark, jumbles), rules_only).select("doc_id", "text")
    )
    assert actual == [(n, text and redact(text)) for n, text in enumerate(jumbles)]


@pytest.mark.parametrize(
    "alphabet",
    [
        string.ascii_letters + string.digits,
        "0123456789abcdef",
        string.ascii_uppercase + "234567",
    ],
)
def test_markov_chains_detect_keys_missed_by_rules(spark, model, alphabet):
    rng = random.Random(1)
    texts = [f"use {''.join(rng.choices(alphabet, k=28))}, please" for _ in range(200)]
    assert (
        collect_spans(documents(spark, texts), model).count([("random", 4, 32)]) >= 190
    )


def test_markov_chains_rarely_flag_unseen_words_and_identifiers(spark, model):
    texts = [row["text"] for row in read_input_rows("documents", "sf0.1")[-1000:]]
    words = re.findall(r"\b[a-z]{5,}\b", " ".join(texts[:50]))
    trigrams = zip(words, words[1:], words[2:])
    identifiers = [f"{a}{b.title()}{c.title()} {a}_{b}_{c}" for a, b, c in trigrams]
    clean_texts = [text for text in texts if not plain_spans(text)] + identifiers
    assert (
        sum(map(bool, collect_spans(documents(spark, clean_texts), model)))
        <= len(clean_texts) / 1000
    )


def test_query_reports_rule_matches_without_python_udfs_or_shuffles(spark):
    findings_df = queries.secret_findings(spark, data_dir("sf0.01"))
    plan = findings_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Pandas|Exchange", plan)
    texts = {row["doc_id"]: row["text"] for row in read_input_rows("documents")}
    for row in findings_df.collect():
        spans = plain_spans(texts.pop(row.doc_id))
        formatted_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert list(row[1:4]) == [
            sum(span[0] == rule[0] for span in spans) for rule in REFERENCE_RULES
        ]
        assert set(formatted_spans) <= set(row.spans.split(","))
    assert not texts


def test_edge_case_rows_and_empty_tables(spark):
    docs = edge_case_documents(spark)
    empty_df = documents(spark, [])
    model = queries.secret_model(docs)
    assert collect_spans(docs, model) == [[]] * len(edge_case_rows())
    assert redact_secrets(docs, model).exceptAll(docs).isEmpty()
    assert collect_spans(empty_df, queries.secret_model(empty_df)) == []
