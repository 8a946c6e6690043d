"""Small test corpora. All texts, insults and credentials are synthetic."""

import random
import re
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import data_dir, create_df

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)

# Column names that the operators also use, for testing name collisions.
CONFLICTING_COLUMNS = (
    "key row score found fingerprint size rank copy digest spans toxic host a.b".split()
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def generate_text(
    seed: object, n_words: int, alphabet: str = "abcdeilmnorstu", vocab_size: int = 400
) -> str:
    """Generate sentences from a Zipf-distributed vocabulary seeded only by ``alphabet``."""
    vocab_rng = random.Random(alphabet)
    text_rng = random.Random(str(seed))
    ranks = range(vocab_size)
    vocab = [
        "".join(vocab_rng.choices(alphabet, k=vocab_rng.randint(3, 8))) for _ in ranks
    ]
    sampled_words = text_rng.choices(
        vocab, [1 / (rank + 3) for rank in ranks], k=n_words
    )
    return " ".join(word + "." * (n % 9 == 8) for n, word in enumerate(sampled_words))


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    rows = [
        (n, text, "xx", f"s{n % 3}", len(text or "")) for n, text in enumerate(texts)
    ]
    return create_df(spark, rows, DOCUMENTS_SCHEMA)


def edge_case_rows() -> list[tuple]:
    """Return rows with nulls in every column, blank and very long texts, and duplicate ids, texts and rows."""
    text = generate_text("odd", 60)
    return [
        (1, None, "xx", "a", None),
        (2, "", None, "a", 0),
        (3, " \t\n\v\f\r", "xx", None, 6),
        (4, "One", "xx", "b", 3),
        (
            5,
            "ÉCOLE İİ Straße\N{NO-BREAK SPACE}x \N{GRINNING FACE} 漢字\0 end",
            "yy",
            "b",
            27,
        ),
        (6, text, "xx", "a", len(text)),
        (6, text, "xx", "a", len(text)),
        (6, generate_text("same id", 40), "xx", "b", 1),
        (-7, text.upper(), "xx", "b", len(text)),
        (None, generate_text("no id", 30), "xx", "a", 1),
        (None, None, None, None, None),
        (2**62, generate_text("long", 200_000), "xx", "a", 1),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def edge_case_documents(spark: SparkSession) -> DataFrame:
    return with_conflicting_columns(
        create_df(spark, edge_case_rows(), DOCUMENTS_SCHEMA).repartition(3)
    )


def read_input_rows(table_name: str, scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(f"{data_dir(scale)}/{table_name}.parquet").to_pylist()
