"""Vectorized sentence segmentation and word feature hashing for batches of texts."""

from typing import NamedTuple
from unicodedata import category

import numpy as np

# Prefix lengths hashed in addition to the full word, so that inflected forms share features.
STEM_LETTERS = (4, 5, 7)

_SENTENCE_TERMINATORS = ".!?…"
_HARD_BREAKS = "\n\r。！？"

_HASH_BASE = 0x9E3779B97F4A7C15

# Maps Basic Multilingual Plane code points to lowercase for letters, marks and digits, else to 0.
_CASE_FOLD_TABLE = np.array(
    [
        ord(c.lower()[0]) if category(c)[0] in "LMN" else 0
        for c in map(chr, range(2**16))
    ],
    np.uint16,
)


class Sentences(NamedTuple):
    """Sentence spans and hashed word features in columnar form.

    ``text``, ``start`` and ``end`` hold each sentence's text index and code point offsets.
    ``features`` and ``sentence`` hold each feature's hash and sentence index.
    """

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    features: np.ndarray
    sentence: np.ndarray


def parse_sentences(texts: list[str]) -> Sentences:
    """Split texts into sentences and hash their word features.

    Each span runs from the sentence's first word to its last. A text with no words yields no spans.
    """
    code_points = np.frombuffer(
        "\n".join(["", *texts, ""]).encode("utf-32-le"), np.uint32
    )
    folded_chars = _CASE_FOLD_TABLE.take(code_points, mode="clip")
    word_boundaries = np.flatnonzero(np.diff(folded_chars > 0)) + 1
    word_starts = word_boundaries[::2]
    word_ends = word_boundaries[1::2]

    separators = np.flatnonzero(folded_chars[:-1] == 0)
    is_terminator = np.isin(
        code_points[separators], [*map(ord, _SENTENCE_TERMINATORS)]
    ) & (folded_chars[separators + 1] == 0)
    breaks = separators[
        is_terminator | np.isin(code_points[separators], [*map(ord, _HARD_BREAKS)])
    ]
    first_word_ids = np.unique(
        np.append(np.searchsorted(word_starts, breaks), len(word_starts))
    )
    sentence_ids = np.repeat(
        np.arange(len(first_word_ids) - 1), np.diff(first_word_ids)
    )
    starts = word_starts[first_word_ids[:-1]]
    ends = word_ends[first_word_ids[1:] - 1]

    text_offsets = np.cumsum([1, *(len(text) + 1 for text in texts)])
    text_ids = np.searchsorted(text_offsets, starts, side="right") - 1
    features, word_ids = _word_features(folded_chars, word_starts, word_ends)
    return Sentences(
        text_ids,
        starts - text_offsets[text_ids],
        ends - text_offsets[text_ids],
        features,
        sentence_ids[word_ids],
    )


def _word_features(
    folded_chars: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return polynomial hashes of words and their prefixes, and the word index of each hash."""
    powers = np.full(len(folded_chars), _HASH_BASE, np.uint64).cumprod()
    prefix_sums = (powers * folded_chars).cumsum()
    start_sums = prefix_sums[starts - 1]
    inverse_powers = powers[-starts] * np.uint64(
        pow(_HASH_BASE, -len(folded_chars), 2**64)
    )
    features = [~((prefix_sums[ends - 1] - start_sums) * inverse_powers)]
    word_ids = [np.arange(len(starts))]
    for length in STEM_LETTERS:
        eligible_ids = np.flatnonzero(ends - starts >= length)
        features.append(
            (prefix_sums[starts[eligible_ids] + length - 1] - start_sums[eligible_ids])
            * inverse_powers[eligible_ids]
        )
        word_ids.append(eligible_ids)
    return np.concatenate(features).view(np.int64), np.concatenate(word_ids)
