"""Alignment of two tokenizers' tokens against one worked out token by token."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tidewater.llm import token_alignment
from tidewater.session import work_dir

# Made up for the test: odd spacing, byte pieces, special tokens' strings, changed and empty texts.
TEXTS = [
    None, "", " ", "  two  spaces ", "Hello world's end.", "<|endoftext|> </s> <s>x", "étude ½ 日本語 👩‍👩‍👧", "a▁b", "\n\n\ta\r\n",
    "der Straßenbahnhaltestelle", "the the the the", "the the the the", "x" * 3000, "word, " * 2000, "\x00nul", "a b c", "ﬁx Å",
]


def model_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def plain_alignments(texts: list) -> list[tuple]:
    byte_bpe = Tokenizer.from_file(model_path(token_alignment.BYTE_TOKENIZER))
    byte_bpe.encode_special_tokens = True
    pieces = SentencePieceProcessor(model_file=model_path(token_alignment.PIECE_TOKENIZER))
    signs = token_alignment._bytes_of_signs()
    links, heads, pair_counts = [], [], Counter()
    for text in texts:
        spaced = " " + (text or "")
        a = [(i, bytes(signs[s] for s in byte_bpe.id_to_token(i))) for i in byte_bpe.encode(spaced, add_special_tokens=False).ids]
        b = [(i, bytes([int(pieces.id_to_piece(i)[1:-1], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode())
             for i in pieces.encode(text or "")]
        if not text or any(b"".join(token for _, token in side) != spaced.encode() for side in (a, b)):
            heads.append((0, 0, 0, 0, ""))
            links.append([])
            continue
        spans = []
        for side in (a, b):
            at, own = 0, []
            for i, token in side:
                own.append((at, at + len(token), i))
                at += len(token)
            spans.append(own)
        own_links = [(x, y) for start, end, x in spans[0] for begin, stop, y in spans[1] if start < stop and begin < end]
        shared = sorted({end for _, end, _ in spans[0]} & {end for _, end, _ in spans[1]})
        groups = ["|".join(",".join(str(i) for start, end, i in side if low <= start and end <= high) for side in spans)
                  for low, high in zip([0, *shared], shared)]
        heads.append((len(a), len(b), len(groups), len(own_links), hashlib.sha256(";".join(groups).encode()).hexdigest()))
        links.append(own_links)
        pair_counts.update(own_links)
    highest: dict[int, int] = {}
    for (_, second), n in pair_counts.items():
        highest[second] = max(n, highest.get(second, 0))
    return [(*head[:4], sum(pair_counts[pair] == highest[pair[1]] for pair in own), sum(pair_counts[pair] for pair in own), head[4])
            for head, own in zip(heads, links)]


@pytest.mark.parametrize("texts", [TEXTS, [None, ""], []])
@pytest.mark.parametrize("block_bytes", [3 << 20, 20])
def test_equals_the_plain_alignment(spark, monkeypatch, texts, block_bytes):
    with open(model_path(token_alignment.BYTE_TOKENIZER), encoding="utf-8") as definition:
        byte_definition = definition.read()
    with open(model_path(token_alignment.PIECE_TOKENIZER), "rb") as model:
        piece_model = model.read()
    # Small blocks: counts have to meet across them.
    monkeypatch.setattr(token_alignment, "BLOCK_BYTES", block_bytes)
    docs = spark.createDataFrame([(n, text, "kept out") for n, text in enumerate(texts)], "doc_id long, text string, links string")
    found = token_alignment.aligned_tokens(docs.repartition(3), byte_definition, piece_model).orderBy("doc_id").collect()
    assert [tuple(row)[1:] for row in found] == plain_alignments(texts)


def test_rows_without_id_and_repeated_rows_stay(spark):
    docs = spark.createDataFrame([(None, "one two"), (1, "one two"), (1, "one two")], "doc_id long, text string")
    with open(model_path(token_alignment.BYTE_TOKENIZER), encoding="utf-8") as definition:
        byte_definition = definition.read()
    with open(model_path(token_alignment.PIECE_TOKENIZER), "rb") as model:
        piece_model = model.read()
    rows = token_alignment.aligned_tokens(docs, byte_definition, piece_model).collect()
    assert sorted((row["doc_id"] or 0, row["count_sum"]) for row in rows) == [(0, 6), (1, 6), (1, 6)]


def test_stored_files_hold_few_blocks(spark, monkeypatch):
    monkeypatch.setattr(token_alignment, "BLOCK_BYTES", 1)  # Every text is a block of its own.
    docs = spark.range(3 * token_alignment.TASK_BLOCKS).coalesce(1).selectExpr("id AS doc_id", "'one two' AS text")
    byte_definition = open(model_path(token_alignment.BYTE_TOKENIZER), encoding="utf-8").read()
    piece_model = open(model_path(token_alignment.PIECE_TOKENIZER), "rb").read()
    assert token_alignment.aligned_tokens(docs, byte_definition, piece_model).count() == 3 * token_alignment.TASK_BLOCKS
    blocks = spark.read.parquet(work_dir(spark, "llm", "aligned-blocks") + "/*")
    files = blocks.groupBy(F.input_file_name()).count()
    assert files.agg(F.max("count")).first()[0] == token_alignment.TASK_BLOCKS
