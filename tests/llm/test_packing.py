"""Sequence packing test helpers and a test for scoped Arrow batch size limits."""

import math
import os
import pickle
import time
import timeit
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import documents, read_input_rows, edge_case_documents
from tests.support import data_dir
from wattloom.llm import queries
from wattloom.llm.texts import small_batches


def tokenizer_path(filename=queries.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def reference_token_ids(texts, filename=queries.TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(tokenizer_path(filename))
    return [
        (*tokenizer.encode(text or "", add_special_tokens=False).ids, 2)
        for text in texts
    ]


def sequence_lengths(segments, max_length):
    lengths = Counter()
    for segment in sorted(segments, key=lambda segment: segment.offset):
        assert segment.offset == lengths[segment.sequence_id] and segment.length > 0
        lengths[segment.sequence_id] += segment.length
    assert max(lengths.values()) <= max_length
    return list(lengths.values())


def test_batch_size_limit_applies_only_inside_context_manager(spark):
    def count_rows(batches):
        return (pa.record_batch({"n": [len(batch)]}) for batch in batches)

    docs = documents(spark, ["x" * 1000] * 50).coalesce(1)
    with small_batches(spark, 5000):
        assert (
            max(row.n for row in docs.mapInArrow(count_rows, "n long").collect()) <= 6
        )
    assert docs.mapInArrow(count_rows, "n long").first().n == 50
