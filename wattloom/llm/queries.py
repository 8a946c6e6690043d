"""Predefined queries that run the operators on the corpus tables in a data directory.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, toxic),
``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding). Queries that train a model
hold out and flag one fold of the documents, so that results can be evaluated on unseen rows.
"""

import os
from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.llm import (
    language_id,
    lm_scoring,
    mixing,
    nearest,
    secret_scan,
    simhash,
    style_tree,
    toxicity,
)

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2

SOURCE_WEIGHTS = (3, 1, 2)
MIX_VOLUME = 1.5
MIX_MAX_EPOCHS = 2

QUERY_ID_STEP = 50


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the data directory without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, equals ``fold``.

    Null ids belong to no fold.
    """
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return (checksum % num_folds).eqNullSafe(fold).alias("held_out")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id among its near duplicates."""
    groups = simhash.near_duplicate_groups(read_corpus_table(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on four fifths of the labels."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~in_fold(0, 5))
    return toxicity.fit_toxicity(read_corpus_table(spark, data_dir), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and offending sentences."""
    model = toxicity_model(spark, data_dir)
    scored = toxicity.score_toxicity(read_corpus_table(spark, data_dir), model)
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", in_fold(0, 5), "score", predicted, "offending")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under PPM and under a word model.

    Both models are trained on four fifths of the documents.
    """
    docs = read_corpus_table(spark, data_dir)
    held_out = in_fold(1, 5)
    scored = lm_scoring.score_texts(
        docs, lm_scoring.fit_language_model(docs.filter(~held_out))
    )
    return scored.select("doc_id", held_out, *scored.columns[1:])


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, flagging undetermined results as rejected.

    The dictionaries are trained on two thirds of the documents.
    """
    docs = read_corpus_table(spark, data_dir)
    held_out = in_fold(1, 3)
    dictionaries = language_id.fit_dictionaries(docs.filter(~held_out))
    rejected = (F.col("language") == language_id.UNDETERMINED).alias("rejected")
    return language_id.identify_languages(docs, dictionaries).select(
        "doc_id",
        held_out,
        F.col("best").alias("lang_pred"),
        "score",
        "margin",
        rejected,
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing site boilerplate."""
    pages = read_corpus_table(spark, data_dir, "pages")
    texts = style_tree.extract_main_text(pages, style_tree.build_style_trees(pages))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest to each one whose id is a multiple of 50."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    queries = vectors.filter(F.col("vec_id") % QUERY_ID_STEP == 0)
    return nearest.nearest_neighbours(nearest.build_index(vectors), queries)


def standard_mix(docs: DataFrame) -> mixing.Mix:
    """Plan a mix of 1.5x the input words, cycling source weights 3, 1, 2, with at most 2 epochs."""

    def assign_weights(sources: Sequence[mixing.Source]) -> dict[mixing.Source, int]:
        return dict(zip(sources, cycle(SOURCE_WEIGHTS)))

    return mixing.plan_mix(docs, assign_weights, MIX_VOLUME, MIX_MAX_EPOCHS)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words the standard mix takes from each document, with its source's target."""
    return mixing.mix_usage(standard_mix(read_corpus_table(spark, data_dir)))


def secret_model(docs: DataFrame) -> secret_scan.SecretModel:
    """Train the secret scanner's Markov chains on labelled samples derived from the documents."""
    return secret_scan.fit_secret_model(secret_scan.labelled_samples(docs))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's match count per rule, a digest of those spans, and all spans as text.

    ``spans`` are full matches. ``secret_spans`` exclude the variable names in assignments.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column, start_field: str = "start") -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s[start_field], s["end"])
        )
        return F.array_join(entries, ",")

    docs = read_corpus_table(spark, data_dir)
    return secret_scan.scan_secrets(docs, secret_model(docs)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.RULES
        ),
        F.sha2(format_spans(filter_spans(*secret_scan.RULES)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
        format_spans(F.col("spans"), "secret_start").alias("secret_spans"),
    )
