"""Packing whole documents: places, ids, and dominance against exact optima."""

from __future__ import annotations

import random
import struct
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tidewater.llm import bpe, dominance_packing, packing
from tidewater.llm.text_ids import TextIds, text_slices

# Made up for the test: null, empty, repeated and long texts, signs, special tokens' strings, marks.
TEXTS = [
    None, "", "", " ", "a.\n", "A.,B. C.. D,\n\nE.", "x- y-- (z) b&% c|", "<|endoftext|> <|endoftext|>. b|> c",
    "étude. İ ΣΑΣ. \x1c a\tb\x85c.", "H̱. á, x.́ y", "don't !!?? 12345 snake_case 9.", "日本語 ½.",
    "word " * 700, "the the the", "the the the", "ab" * 900 + ".",
]


@lru_cache(maxsize=None)
def fewest(pieces: tuple[int, ...], size: int) -> int:
    """The least number of sequences, by trying every content for that of the longest piece."""
    if not pieces:
        return 0
    first, others = pieces[0], pieces[1:]
    rests = {others}
    contents = [(size - first, others, 0)]
    while contents:
        room, rest, start = contents.pop()
        for n in range(start, len(rest)):
            if rest[n] <= room:
                left = rest[:n] + rest[n + 1 :]
                rests.add(left)
                contents.append((room - rest[n], left, n))
    return 1 + min(fewest(rest, size) for rest in rests)


def test_fixed_sets_never_cost_a_sequence():
    rng = random.Random(5)
    fixed_pieces = 0
    for _ in range(1000):
        size = rng.choice([7, 12, 20, 30])
        pieces = sorted((rng.randint(1, size) for _ in range(rng.randint(1, 8))), reverse=True)
        left = np.bincount(pieces, minlength=size + 1)
        fixed = dominance_packing.reduce_by_dominance(left)
        rest = tuple(n for n in range(size, 0, -1) for _ in range(left[n]))
        assert all(sum(content) <= size for content, _ in fixed)
        assert sum(repeats for _, repeats in fixed) + fewest(rest, size) == fewest(tuple(pieces), size)
        fixed_pieces += len(pieces) - len(rest)
    assert fixed_pieces > 1000


def test_best_fit_equals_packing_piece_by_piece():
    rng = random.Random(6)
    for _ in range(300):
        size = rng.choice([10, 25, 40])
        pieces = sorted((rng.randint(1, size) for _ in range(rng.randint(0, 60))), reverse=True)
        rooms: list[int] = []
        for n in pieces:
            fitting = [room for room in rooms if room >= n]
            if fitting:
                rooms.remove(min(fitting))
            rooms.append((min(fitting) if fitting else size) - n)
        packed = dominance_packing.best_fit(np.bincount(pieces, minlength=size + 1))
        found = [size - sum(n * copies for n, copies in content) for content, repeats in packed for _ in range(repeats)]
        assert sorted(found) == sorted(rooms)


@pytest.mark.parametrize("rows", [len(TEXTS), 0])
def test_every_token_has_one_place(spark, rows):
    size = 512
    docs = spark.createDataFrame([(n, text, "kept out") for n, text in enumerate(TEXTS)][:rows],
                                 "doc_id long, text string, length string").repartition(3)
    pieces = dominance_packing.whole_document_sequences(docs, size=size).collect()
    library = Tokenizer.from_str(bpe.tokenizer_json())
    for doc_id, text in enumerate(TEXTS[:rows]):
        ids = library.encode(text or "", add_special_tokens=False).ids + [packing.END_OF_DOCUMENT]
        own = sorted((p for p in pieces if p["doc_id"] == doc_id), key=lambda p: p["piece"])
        assert [p["start"] for p in own] == list(range(0, len(ids), size))
        for p in own:
            part = ids[p["start"] : p["start"] + size]
            assert (p["length"], p["ids_crc32"]) == (len(part), crc32(struct.pack(f"<{len(part)}I", *part)))
    places: dict[int, list] = {}
    for p in pieces:
        places.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    for parts in places.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= size


def test_rows_without_id_are_packed(spark):
    docs = spark.createDataFrame([(None, "one"), (None, "two")], "doc_id long, text string")
    assert dominance_packing.whole_document_sequences(docs).count() == 2


def test_ids_do_not_depend_on_the_batch():
    encoder = TextIds(bpe.tokenizer_json())
    batch = pa.RecordBatch.from_arrays([pa.array(TEXTS, pa.string())], ["text"])
    whole, ends = encoder(batch["text"])
    apart = [encoder(part["text"])[0] for part in text_slices([batch], "text", most=10)]
    assert len(apart) > 5 and np.concatenate(apart).tolist() == whole.tolist() and ends[-1] == len(whole)
