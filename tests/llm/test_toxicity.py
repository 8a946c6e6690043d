"""Test the toxicity model's held-out accuracy and sentence-level attribution."""

import random

import pandas as pd
import pytest

from tests.llm.corpus import (
    documents,
    read_input_rows,
    edge_case_documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import area_under_roc, data_dir, create_df, to_pandas
from wattloom.llm import queries
from wattloom.llm.sentences import parse_sentences
from wattloom.llm.toxicity import filter_toxic_documents, fit_toxicity, score_toxicity

LABELS_SCHEMA = "doc_id BIGINT, toxic INT"

# Synthetic insults used only for testing.
INSULTS = ["zwygk", "kwyxgh", "ghyzzwp", "jükpfx"]


@pytest.fixture(scope="module")
def model(spark):
    rng, texts = random.Random(0), []
    for n in range(600):
        words = generate_text(n, rng.randint(20, 300)).split()
        for insult in rng.sample(INSULTS, 2 * (n % 5 == 0)):
            words.insert(rng.randrange(len(words)), insult)
        texts.append(" ".join(words))
    labels_df = create_df(
        spark, [(n, int(n % 5 == 0)) for n in range(600)], LABELS_SCHEMA
    )
    return fit_toxicity(documents(spark, texts), labels_df)


def test_parses_sentence_spans():
    texts = ["One two. Three!\n\N{GRINNING FACE} 3.5 four", "", "?!", "five"]
    sentences = parse_sentences(texts)
    spans = [
        texts[i][start:end]
        for i, start, end in zip(sentences.text, sentences.start, sentences.end)
    ]
    assert spans == ["One two", "Three", "3.5 four", "five"]


def test_learns_sentence_attribution_from_document_labels(spark, model):
    texts = [
        f"{generate_text(insult, 90)} É {insult.upper()} you. {generate_text(1, 90)}"
        for insult in INSULTS
    ]
    for doc_id, score, toxic_spans in score_toxicity(
        documents(spark, texts), model
    ).collect():
        assert score > 0.5
        flagged_sentences = [
            texts[doc_id][span.start : span.end] for span in toxic_spans
        ]
        assert flagged_sentences == [f"É {INSULTS[doc_id].upper()} you"]


def test_scores_combine_by_noisy_or(spark, model):
    parts = [f"a {INSULTS[0]}.", f"{generate_text(5, 90)} {INSULTS[1]}"]
    rows = sorted(
        score_toxicity(documents(spark, [*parts, "\n".join(parts)]), model).collect()
    )
    p_clean_first, p_clean_second, p_clean_combined = (
        (1 - row.score) / (1 - model.leak) for row in rows
    )
    assert p_clean_combined == pytest.approx(p_clean_first * p_clean_second)


def test_drops_only_toxic_rows_regardless_of_insult_position(spark, model):
    long_text = generate_text("long", 200_000)
    docs = with_conflicting_columns(
        documents(spark, [long_text, f"{long_text} {INSULTS[1]}", None, ""])
    )
    filtered_df = filter_toxic_documents(docs, model)
    assert filtered_df.columns == docs.columns
    assert sorted(row.doc_id for row in filtered_df.select("doc_id").collect()) == [
        0,
        2,
        3,
    ]


def test_many_toxic_near_duplicates_do_not_suppress_other_insult_weights(spark):
    # Synthetic toxic text whose near duplicates contain more cue occurrences than fit in one block.
    toxic_text = " ".join(f"{n:03}vvvvv" for n in range(40))
    near_duplicates = [f"{toxic_text} " * 45 + str(n) for n in range(300)]
    base_texts = [
        f"{generate_text(n, 40)} {INSULTS[n % 4] * (n % 5 == 0)}" for n in range(600)
    ]
    labels_df = create_df(
        spark, [(n, int(n % 5 == 0 or n >= 600)) for n in range(900)], LABELS_SCHEMA
    )
    model = fit_toxicity(documents(spark, base_texts + near_duplicates), labels_df)
    held_out = [
        f"{generate_text(suffix, 40)} {suffix}" for suffix in ["", toxic_text, *INSULTS]
    ]
    assert [
        row.doc_id
        for row in filter_toxic_documents(documents(spark, held_out), model).collect()
    ] == [0]


def test_query_held_out_accuracy(spark):
    predictions = to_pandas(queries.toxicity_scores(spark, data_dir("sf0.1")))
    assert len(predictions) == len(read_input_rows("documents", "sf0.1"))
    held_out = predictions[predictions.held_out].merge(
        pd.DataFrame(read_input_rows("labels", "sf0.1"))
    )
    assert area_under_roc(held_out.score, held_out.toxic) > 0.95
    assert (held_out.predicted == held_out.toxic).mean() > 0.97


@pytest.mark.parametrize(
    "labels", [[], [(6, 1), (6, 0), (1, 1), (None, 1), (4, None), (5, 0)], [(6, 1)]]
)
def test_edge_case_rows_and_labels(spark, labels):
    docs = edge_case_documents(spark)
    rows = score_toxicity(
        docs, fit_toxicity(docs, create_df(spark, labels, LABELS_SCHEMA))
    ).collect()
    assert len(rows) == len(edge_case_rows()) and all(
        0 <= row.score <= 1 for row in rows
    )
    assert all(
        row.score < 0.3 and not row.offending for row in rows if row.doc_id in (1, 2, 3)
    )


def test_empty_tables(spark):
    docs = documents(spark, [])
    assert (
        score_toxicity(
            docs, fit_toxicity(docs, create_df(spark, [], LABELS_SCHEMA))
        ).collect()
        == []
    )
