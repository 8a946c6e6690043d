"""Test the PPM and word unigram models against symbol-by-symbol reference implementations."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    ascii_lower,
    documents,
    read_input_rows,
    edge_case_documents,
    edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import data_dir, collect_sorted
from wattloom.llm import queries
from wattloom.llm.lm_scoring import fit_language_model, score_texts
from wattloom.llm.ppm import log_probabilities


class ReferenceModel:
    def __init__(self, texts, order):
        self.order = order
        self.trie = defaultdict(Counter)
        self.words = Counter(token for text in texts for token in self.tokens(text))
        for text in texts:
            for context, symbol in self.steps(text):
                for start in range(order + 1):
                    self.trie[context[start:]][symbol] += 1
                    if self.trie[context[start:]][symbol] > 1:
                        break

    def tokens(self, text):
        return [*split_words(ascii_lower(text)), None]

    def steps(self, text):
        data = b"\xff" * self.order + ascii_lower(text).encode() + b"\xff"
        return (
            (data[n - self.order : n], data[n]) for n in range(self.order, len(data))
        )

    def chance(self, context, symbol):
        escape_prob, excluded = 1.0, set()
        for start in range(self.order + 1):
            counts = {
                s: c for s, c in self.trie[context[start:]].items() if s not in excluded
            }
            if symbol in counts:
                return escape_prob * (counts[symbol] - 0.5) / sum(counts.values())
            if counts:
                escape_prob *= len(counts) / 2 / sum(counts.values())
            excluded.update(counts)
        return escape_prob / (256 - len(excluded))

    def row(self, text):
        counts = [self.words[token] for token in self.tokens(text)]
        total = self.words.total()
        base_score = sum(
            math.log10((c + 0.5) / (total + 0.5 * (len(self.words) + 1)))
            for c in counts
        )
        score = sum(
            n * math.log10(self.chance(*s))
            for s, n in Counter(self.steps(text)).items()
        )
        return len(counts), sum(c > 0 for c in counts), total, base_score, score


def assert_scores(scored_df, texts, reference_model):
    actual = collect_sorted(
        scored_df.select("n_tokens", "n_known", "train_tokens", "base_score", "score")
    )
    assert actual == [
        pytest.approx(row, 1e-9) for row in sorted(map(reference_model.row, texts))
    ]


def test_query_matches_reference_models(spark):
    scored_df = queries.language_model_scores(spark, data_dir("sf0.001"))
    texts = {
        row["doc_id"]: row["text"] for row in read_input_rows("documents", "sf0.001")
    }
    training_texts = [
        texts[row.doc_id] for row in scored_df.collect() if not row.held_out
    ]
    assert 0.7 < len(training_texts) / len(texts) < 0.9
    assert_scores(scored_df, texts.values(), ReferenceModel(training_texts, 4))


@pytest.mark.parametrize("order, broadcast", [(2, 100), (4, 0), (6, 10**6)])
def test_edge_case_rows_match_reference_across_broadcast_thresholds(
    spark, order, broadcast
):
    docs = edge_case_documents(spark)
    model = fit_language_model(docs.filter("doc_id IN (1, 3, 6)"), order)
    reference_model = ReferenceModel(
        [row[1] for row in edge_case_rows() if row[0] in (1, 3, 6)], order
    )
    assert_scores(
        score_texts(docs, model, broadcast),
        [row[1] for row in edge_case_rows()],
        reference_model,
    )


def test_probabilities_sum_to_one_in_seen_and_unseen_contexts(spark):
    text = generate_text(0, 500)
    contexts = [
        int.from_bytes(c.encode()) for c in (text[7:11], "??" + text[9:11], "????")
    ]
    context_symbols_df = spark.range(256).select(
        F.explode(F.lit(contexts)).alias("c"), "id"
    )
    ngrams = fit_language_model(documents(spark, [text])).grams
    log_probs_df = log_probabilities(
        ngrams, context_symbols_df.selectExpr("c * 256L + id AS token"), 4
    )
    totals = (
        log_probs_df.groupBy(F.expr("token div 256"))
        .agg(F.sum(F.pow(10, "value")))
        .collect()
    )
    assert [total for _, total in totals] == pytest.approx([1, 1, 1])


def test_empty_tables(spark):
    empty_model = fit_language_model(documents(spark, []))
    assert score_texts(documents(spark, []), empty_model).collect() == []
    row = score_texts(documents(spark, ["some text"]), empty_model).first()
    assert (row.n_known, row.base_score, row.bits_per_byte) == pytest.approx((0, 0, 8))
