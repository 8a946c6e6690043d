"""Compression-based language identification.

Each language has a raw-content Zstandard dictionary built from its most common words. A document
is compressed with each dictionary and assigned the language with the smallest output. If the
margin over the second-best language is too small, the document is labelled undetermined.
"""

import math
import string
from collections.abc import Iterator, Mapping

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattloom.llm.texts import sanitize_text

UNDETERMINED = "und"

SAMPLES_PER_LANGUAGE = 1000
DICTIONARY_BYTES = 2**15
MAX_LANGUAGES = 1000
MIN_MARGIN = 0.01

# Lower compression levels miss matches as short as a single word.
_LEVEL = 6

# Compress long texts in chunks, or matches within the text would outweigh dictionary matches.
_PART_BYTES = 4096

# Softmax scale: each size gap of this fraction plus one byte makes a language e times as likely.
_DECISIVE_MARGIN = 0.03

_BUCKET_BYTES = 1024

_IGNORED_BYTES = (string.digits + string.punctuation.replace("'", "")).encode()
_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")

# Zstandard leaves a block uncompressed unless it saves several bytes, making all dictionaries tie.
# This padding guarantees that saving, so even one matching word affects the compressed size.
_PADDING = bytes(64)

_RESULT_TYPE = pa.struct(
    {
        "language": pa.string(),
        "best": pa.string(),
        "margin": pa.float64(),
        "score": pa.float64(),
    }
)


def fit_dictionaries(
    docs_df: DataFrame,
    samples_per_language: int = SAMPLES_PER_LANGUAGE,
    dictionary_bytes: int = DICTIONARY_BYTES,
) -> dict[str, bytes]:
    """Build a compression dictionary for each ``lang``, ordered from most to least common language.

    Words are counted in about ``samples_per_language`` distinct texts, sampled by hash. Using full
    text would include licences and other boilerplate shared across languages. Rows with a null
    language or no letters are ignored.
    """
    df = docs_df.select(
        "lang", sanitize_text().alias("text"), F.xxhash64("text").alias("digest")
    )
    df = df.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = dict(
        df.groupBy("lang").agg(F.count_distinct("digest")).take(MAX_LANGUAGES + 1)
    )
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} distinct values")
    if not counts:
        return {}
    doc_count = F.map_from_arrays(F.lit(list(counts)), F.lit(list(counts.values())))[
        F.col("lang")
    ]
    samples_df = df.filter(F.pmod("digest", doc_count) < samples_per_language)

    vocab = _common_words(
        samples_df.dropDuplicates(["lang", "digest"]), dictionary_bytes
    ).toArrow()
    # Put the most common words last, where matches are cheapest to encode.
    vocab = vocab.sort_by([("count", "ascending"), ("word", "ascending")])
    return {
        lang: b" ".join(
            [b"", *vocab.filter(pc.field("lang") == lang)["word"].to_pylist(), b""]
        )
        for lang in sorted(counts, key=lambda lang: (-counts[lang], lang))
    }


def _common_words(samples_df: DataFrame, max_bytes: int) -> DataFrame:
    """Return each language's top words by document frequency, up to ``max_bytes`` including spaces.

    Words are ranked within hash buckets, each of which gets an equal share of the byte budget.
    """

    @F.arrow_udf("array<binary>")
    def distinct_words_udf(texts: pa.Array) -> pa.Array:
        word_sets = [set(_normalise(text.as_py()).split()) for text in texts]
        return pa.array(word_sets, pa.list_(pa.binary()))

    words_df = samples_df.select(
        "lang", F.explode(distinct_words_udf("text")).alias("word")
    )
    n_buckets = math.ceil(max_bytes / _BUCKET_BYTES)
    bucket_window = Window.partitionBy(
        "lang", F.pmod(F.xxhash64("word"), F.lit(n_buckets))
    )
    frequency_window = bucket_window.orderBy(F.desc("count"), F.length("word"), "word")
    cumulative_bytes = F.sum(F.length("word") + 1).over(frequency_window)
    ranked_df = (
        words_df.groupBy("lang", "word").count().withColumn("used", cumulative_bytes)
    )
    return ranked_df.filter(F.col("used") <= max_bytes // n_buckets).drop("used")


def identify_languages(
    docs_df: DataFrame,
    dictionaries: Mapping[str, bytes],
    min_margin: float = MIN_MARGIN,
) -> DataFrame:
    """Return ``doc_id``, ``language``, ``best``, ``margin`` and ``score`` for each document.

    ``best`` compresses the full text most, with ties broken by dictionary order. ``margin`` is its
    relative size reduction over the second-best language, and ``score`` a confidence from 0 to 1.
    ``language`` is ``best``, or ``und`` if the margin is below ``min_margin``. Both are ``und``,
    with score 0, if the text is null or has no letters, or if there are no dictionaries.
    """
    broadcast = docs_df.sparkSession.sparkContext.broadcast(dict(dictionaries))

    @F.arrow_udf("language string, best string, margin double, score double")
    def identify_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressors = {
            lang: _compressor(content) for lang, content in broadcast.value.items()
        }
        for texts in batches:
            yield pa.array(
                [_classify_text(t.as_py(), compressors, min_margin) for t in texts],
                _RESULT_TYPE,
            )

    return docs_df.select(
        "doc_id", identify_udf(sanitize_text()).alias("found")
    ).select("doc_id", "found.*")


def _normalise(text: str) -> bytes:
    return f" {text.lower()} ".encode().translate(_TO_SPACE, _IGNORED_BYTES)


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(level=_LEVEL)
    return zstandard.ZstdCompressor(dict_data=dictionary)


def _classify_text(
    text: str, compressors: Mapping[str, zstandard.ZstdCompressor], min_margin: float
) -> tuple[str, str, float, float]:
    if not compressors or not any(map(str.isalpha, text)):
        return UNDETERMINED, UNDETERMINED, 0.0, 0.0
    data = _normalise(text)
    chunks = [
        data[i : i + _PART_BYTES] + _PADDING for i in range(0, len(data), _PART_BYTES)
    ]
    sizes = {
        lang: sum(len(c.compress(chunk)) for chunk in chunks)
        for lang, c in compressors.items()
    }
    best, *others = sorted(sizes, key=sizes.get)
    margin = 1 - sizes[best] / sizes[others[0]] if others else 1.0
    softmax_scale = 1 + _DECISIVE_MARGIN * sizes[best]
    score = 1 / sum(
        math.exp((sizes[best] - size) / softmax_scale) for size in sizes.values()
    )
    return best if margin >= min_margin else UNDETERMINED, best, margin, score
