"""Token ids, decoded texts and packing against the tokenizers library and exact round trips."""

from __future__ import annotations

import struct
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from tidewater.llm import bpe, packing

# Made up for the test: odd spacing, special tokens' strings, combining marks and long words.
TEXTS = [
    None, "", " ", "Hello  world's", "<|endoftext|>x<|startoftext|> 're", "étude İ ΣΑΣ \x1c a\tb\x85c", "ab" * 900,
    "don't !!?? 12345 snake_case", "日本語 👩‍👩‍👧", "the the the", "the the the",
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(list(enumerate(TEXTS)) + [(None, "no id")], "doc_id long, text string")


def test_ids_and_decoded_text_equal_the_library(docs):
    definition = bpe.tokenizer_json()
    library = Tokenizer.from_str(definition)
    for row in bpe.encode_decode(docs, definition).collect():
        ids = library.encode(row["text"] or "", add_special_tokens=False).ids
        assert row["token_ids"] == struct.pack(f"<{len(ids)}I", *ids)
        assert row["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_clashing_columns_are_replaced(docs):
    from pyspark.sql import functions as F

    clashing = docs.withColumn("decoded", F.lit(1)).withColumn("extra", F.lit(2))
    assert bpe.encode_decode(clashing, bpe.tokenizer_json()).columns == ["doc_id", "text", "extra", "token_ids", "decoded"]


def test_packing_places_every_token_once(docs):
    size = 64
    library = Tokenizer.from_str(bpe.tokenizer_json())
    pieces = packing.packed_sequences(docs, size=size).collect()
    sequences: dict[int, list] = {}
    for piece in pieces:
        sequences.setdefault(piece["sequence_id"], []).append((piece["offset"], piece["length"]))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= size
    for doc_id, text in enumerate(TEXTS):
        ids = library.encode(text or "", add_special_tokens=False).ids + [packing.END_OF_DOCUMENT]
        own = sorted((p for p in pieces if p["doc_id"] == doc_id), key=lambda p: p["start"])
        assert sum(p["length"] for p in own) == len(ids) == own[0]["doc_tokens"]
        for p in own:
            part = ids[p["start"] : p["start"] + p["length"]]
            assert p["ids_crc32"] == crc32(struct.pack(f"<{len(part)}I", *part))


def test_packing_an_empty_table(docs):
    assert packing.packed_sequences(docs.limit(0)).count() == 0


def test_plan_leaves_little_padding():
    histogram = np.bincount(np.random.default_rng(3).integers(1, 257, 20_000), minlength=257)
    plan = packing.packing_plan(histogram)
    tokens = int((histogram * np.arange(257)).sum())
    assert plan["sequence"].max() * 256 < 1.01 * tokens
