"""Test containment between the text columns of a table."""

import pytest

from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import create_df, collect_sorted
from wattloom.llm.chunking import measure_containment

PAIRS_SCHEMA = "id INT, quote STRING, article STRING, share_in_article STRING"


def test_detects_quote_regardless_of_offset(spark):
    quote = generate_text("quote", 2000)
    unrelated = generate_text("other", 3000, "fghjkpqvwxyz")
    rows = [
        (0, quote, f"{unrelated} {quote} {unrelated}", "stale"),
        (1, quote, quote[len(quote) // 2 :], None),
        (2, quote, unrelated, None),
        (3, quote, None, None),
        (4, None, quote, None),
        (5, None, "", None),
        (5, None, "", None),
    ]
    pairs_df = with_conflicting_columns(create_df(spark, rows, PAIRS_SCHEMA))
    result_df = measure_containment(pairs_df, "quote", ["article"])
    assert result_df.columns == [*pairs_df.columns, "quote_chunks", "article_chunks"]
    scores = [
        score for _, score in collect_sorted(result_df.select("id", "share_in_article"))
    ]
    assert scores == pytest.approx([1, 0.5, 0, 0, 0, 1, 1], abs=0.03)


def test_empty_table(spark):
    assert (
        measure_containment(
            create_df(spark, [], PAIRS_SCHEMA), "quote", ["article"]
        ).collect()
        == []
    )
