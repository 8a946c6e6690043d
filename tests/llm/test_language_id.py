"""Test held-out accuracy and low-confidence rejection in language identification."""

import pandas as pd
import pytest

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    documents,
    read_input_rows,
    edge_case_documents,
    edge_case_rows,
    generate_text,
)
from tests.support import data_dir, create_df, to_pandas
from wattloom.llm import queries
from wattloom.llm.language_id import fit_dictionaries, identify_languages

ALPHABETS = {"aa": "abcdeilm", "bb": "abcdeiln", "cc": "абвгдеил"}


@pytest.fixture(scope="module")
def training(spark):
    rows = [
        (n, generate_text(n, 150, alphabet), lang, "s", 0)
        for lang, alphabet in ALPHABETS.items()
        for n in range(30)
    ]
    return create_df(spark, rows, DOCUMENTS_SCHEMA)


def test_query_held_out_accuracy(spark):
    predictions = to_pandas(queries.document_languages(spark, data_dir("sf0.01")))
    held_out = predictions[predictions.held_out].merge(
        pd.DataFrame(read_input_rows("documents"))
    )
    assert (held_out.lang_pred == held_out.lang).mean() > 0.99
    assert held_out.rejected.mean() < 0.02 and predictions.score.between(0, 1).all()


def test_rejects_low_margin_predictions_and_scores_full_text(spark, training):
    mixed_text = (
        generate_text(1, 1000, ALPHABETS["aa"])
        + " "
        + generate_text(2, 9000, ALPHABETS["bb"])
    )
    texts = [
        generate_text("new", 40, ALPHABETS["cc"]).upper(),
        mixed_text,
        generate_text(3, 300, "uvwxyzqk"),
    ]
    rows = sorted(
        identify_languages(
            documents(spark, texts), fit_dictionaries(training)
        ).collect()
    )
    assert [row.language for row in rows] == ["cc", "bb", "und"]
    assert rows[2].best in ALPHABETS


def test_dictionaries_are_invariant_to_duplicates_and_partitioning(training):
    duplicates_df = training.where("doc_id = 3").selectExpr(
        "*", "explode(sequence(1, 99)) AS n"
    )
    combined_df = training.union(duplicates_df.drop("n"))
    dictionaries = fit_dictionaries(training, 10, 1000)
    assert fit_dictionaries(combined_df.repartition(7), 10, 1000) == dictionaries
    assert all(900 < len(content) <= 1001 for content in dictionaries.values())


def test_edge_case_rows(spark):
    docs = edge_case_documents(spark)
    rows = identify_languages(docs, fit_dictionaries(docs)).collect()
    assert len(rows) == len(edge_case_rows())
    best_lang_by_id = {row.doc_id: row.best for row in rows}
    assert [best_lang_by_id[n] for n in (1, 2, 3, 5, 6, 2**62)] == [
        "und",
        "und",
        "und",
        "yy",
        "xx",
        "xx",
    ]


def test_empty_tables(spark):
    assert fit_dictionaries(documents(spark, [])) == {}
    assert identify_languages(documents(spark, []), {}).collect() == []
    assert identify_languages(documents(spark, ["words"]), {}).first().best == "und"
