"""Document fingerprinting with content-defined chunking (FastCDC; Xia et al., 2016).

A rolling gear hash over the UTF-8 bytes marks a chunk boundary where its leading bits are zero.
Boundaries depend only on the bytes just before them, so an insertion affects only nearby chunks.
A fingerprint is the set of chunks, each packed into 64 bits as a digest followed by a length.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from wattloom.llm.texts import to_list_array, text_slices, sanitize_text

NORMAL_BYTES = 32

# Hash window size (one hash bit per byte). Also the minimum size of all but a text's last chunk.
WINDOW_BYTES = 16
GEAR = np.array(
    [xxh3_64_intdigest(bytes([byte])) % 2**16 for byte in range(256)], np.uint16
)

# If no boundary is found, force one at this multiple of the target chunk size.
MAX_CHUNK_FACTOR = 4

_LENGTH_MASK = 2**12 - 1
_SLICE_BYTES = 2**18


def chunk_fingerprint(text: Column | str, normal_bytes: int = NORMAL_BYTES) -> Column:
    """Return a text's distinct chunk hashes in deterministic order; empty for null or empty text.

    Uses normalised chunking: a boundary is four times as likely after ``normal_bytes`` as before.
    """
    if not WINDOW_BYTES <= normal_bytes <= _LENGTH_MASK // MAX_CHUNK_FACTOR:
        raise ValueError(
            f"normal_bytes must be {WINDOW_BYTES} to {_LENGTH_MASK // MAX_CHUNK_FACTOR}"
        )

    @F.arrow_udf("array<long>")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        batches = (
            texts[span].cast(pa.binary()) for span in text_slices(texts, _SLICE_BYTES)
        )
        return pa.concat_arrays(
            [_chunk_sets(batch.to_pylist(), normal_bytes) for batch in batches]
        )

    return fingerprint_udf(sanitize_text(text))


def containment(query: Column | str, reference: Column | str) -> Column:
    """Return the byte-weighted fraction of ``query`` chunks found in ``reference``, from 0 to 1.

    An empty text is considered contained only in another empty text.
    """

    def total_bytes(chunks: Column | str) -> Column:
        zero = F.lit(0).cast("long")
        return F.aggregate(
            chunks, zero, lambda acc, c: acc + c.bitwiseAND(_LENGTH_MASK)
        )

    ratio = F.try_divide(
        total_bytes(F.array_intersect(query, reference)), total_bytes(query)
    )
    return F.coalesce(ratio, (F.size(reference) == 0).cast("double"))


def measure_containment(
    df: DataFrame,
    query_col: str,
    ref_cols: Sequence[str],
    normal_bytes: int = NORMAL_BYTES,
) -> DataFrame:
    """Compute the containment of the text in ``query_col`` in each of ``ref_cols``, per row.

    Adds a ``<name>_chunks`` fingerprint for each of these columns and ``share_in_<name>`` for each
    of ``ref_cols``, overwriting existing columns with those names. Null text is treated as empty.
    """
    chunks = {
        f"{c}_chunks": chunk_fingerprint(c, normal_bytes)
        for c in (query_col, *ref_cols)
    }
    ratios = {
        f"share_in_{c}": containment(f"{query_col}_chunks", f"{c}_chunks")
        for c in ref_cols
    }
    return df.withColumns(chunks).withColumns(ratios)


def fingerprint_to_hex(fingerprint: Column | str) -> Column:
    """Encode a fingerprint as 16 lowercase hex digits per chunk."""
    return F.lower(
        F.array_join(F.transform(fingerprint, lambda c: F.lpad(F.hex(c), 16, "0")), "")
    )


def _chunk_sets(texts: list[bytes], normal_bytes: int) -> pa.ListArray:
    data = b"".join(texts)
    hashes = _gear_hashes(data)
    strict_matches = (hashes < 2**WINDOW_BYTES // (2 * normal_bytes)).tobytes()
    loose_matches = (hashes < 2**WINDOW_BYTES * 2 // normal_bytes).tobytes()

    def iter_chunks(start: int, stop: int) -> Iterator[int]:
        while start < stop:
            normal_end = start + normal_bytes
            max_end = start + MAX_CHUNK_FACTOR * normal_bytes
            early_end = strict_matches.find(1, start + WINDOW_BYTES - 1, normal_end) + 1
            end = min(
                early_end or loose_matches.find(1, normal_end, max_end) + 1 or max_end,
                stop,
            )
            yield xxh3_64_intdigest(data[start:end]) & ~_LENGTH_MASK | end - start
            start = end

    offsets = np.cumsum([0, *map(len, texts)]).tolist()
    fingerprints = [
        sorted(set(iter_chunks(start, stop))) for start, stop in pairwise(offsets)
    ]
    values = np.array([chunk for chunks in fingerprints for chunk in chunks], np.uint64)
    return to_list_array(
        values.view(np.int64), [len(chunks) for chunks in fingerprints]
    )


def _gear_hashes(data: bytes) -> np.ndarray:
    """Compute ``hash = 2 * hash + GEAR[byte]`` at every byte, doubling the window on each pass."""
    hashes = GEAR[np.frombuffer(data, np.uint8)]
    span = 1
    while span < WINDOW_BYTES:
        hashes[span:] += hashes[:-span] << span
        span *= 2
    return hashes
