"""Alignment of the tokens that two tokenizers make of the same texts.

Both tokenizers encode every text in full. Where a token of each ends at the same byte and
the next ones begin with a space, the texts are cut: the space-marked tokens anchor the two
sequences to each other. The windows between anchors are short and recur, so each pair of id
tuples is aligned once per block of texts and serves all windows that hold the same ids.

How often two ids are linked is counted over the whole corpus. Every block sums up its own
links and then gets back the counts of just the id pairs that it holds, so no table of all
pairs is held in one place.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.tables import corpus_table, stored
from tidewater.llm.text_ids import joined_ranges, joined_values, text_slices

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
#: Bytes of text in a block (one longer text is a block of its own).
BLOCK_BYTES = 3 << 20
#: Blocks in a stored file, and about as many in a task that finishes them; each takes a few megabytes.
TASK_BLOCKS = 8
#: A pair of ids is kept as one number, the second id in the lower bits.
SECOND_BITS = 20
# How byte-level tokenizers split text into words.
WORD = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

DOCUMENT_COLUMNS = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
BLOCK_COLUMNS = """
    block long, doc_id array<long>, n_a array<long>, n_b array<long>, groups_sha256 array<string>, window_ends array<long>,
    windows binary, groups binary, link_ends binary, links binary, pairs array<long>, counts array<long>
"""


def _bytes_of_signs() -> dict[str, int]:
    """The byte that each sign of a byte-level vocabulary stands for.

    Visible Latin-1 characters stand for themselves; all other bytes, in order, for the
    characters from U+0100 on.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {chr(256 + n): byte for n, byte in enumerate(hidden)}


class TwoTokenizers:
    """A byte-level BPE tokenizer (A) and a sentencepiece model (B), with the bytes of every token."""

    def __init__(self, byte_definition: str, piece_model: bytes):
        import sentencepiece
        import tiktoken

        signs, parsed = _bytes_of_signs(), json.loads(byte_definition)
        special = {token["content"] for token in parsed["added_tokens"]}
        ranks = {bytes(signs[s] for s in token): i for token, i in parsed["model"]["vocab"].items() if token not in special}
        self.byte_bpe = tiktoken.Encoding("byte_bpe", pat_str=WORD, mergeable_ranks=ranks, special_tokens={})
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        self.bytes_a = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.bytes_a[i] = token
        ids = range(self.pieces.get_piece_size())
        self.bytes_b = [
            bytes([int(piece[1:-1], 16)]) if self.pieces.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in zip(ids, self.pieces.id_to_piece(list(ids)))
        ]
        self.lengths_a, self.lengths_b = (np.array([len(token) for token in known]) for known in (self.bytes_a, self.bytes_b))
        self.after_space = np.array([token[:1] == b" " for token in self.bytes_a])
        # Every id as it stands inside a group, and as the last one of its side.
        names = [f"{i}{sign}" for known, signs in ((self.bytes_a, ",|"), (self.bytes_b, ",;")) for i in range(len(known)) for sign in signs]
        self.names = pa.array(names, pa.large_string())

    def encode(self, texts: list[str | None]) -> list[tuple[list[int], list[int]]]:
        """The ids of both for each text; none for texts that either cannot give back byte by byte."""
        encoded = []
        for text, b in zip(texts, self.pieces.encode([text or "" for text in texts], num_threads=1)):
            spaced = " " + (text or "")
            a, exact = self.byte_bpe.encode_ordinary(spaced), spaced.encode()
            same = text and b"".join([self.bytes_a[i] for i in a]) == exact == b"".join([self.bytes_b[i] for i in b])
            encoded.append((a, b) if same else ([], []))
        return encoded


def _shared_ends(end_a: np.ndarray, end_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For the tokens of each side whether one of the other side ends at the same byte."""
    ends = np.zeros((2, int(end_a[-1]) + 1), bool)
    ends[0, end_a] = ends[1, end_b] = True
    return ends[1, end_a], ends[0, end_b]


class Windows:
    """Distinct windows side by side, aligned: groups between shared ends, and linked pairs of ids.

    ``a`` and ``b`` hold the ids of all windows, ``count_a`` and ``count_b`` how many of them
    each window has. Results: ``texts`` (the groups' ids, each group closed by a semicolon),
    ``groups`` (how many), ``pairs`` (of ids whose bytes overlap) and ``link_ends`` (where the
    pairs of each window end).
    """

    def __init__(self, tokenizers: TwoTokenizers, a: np.ndarray, b: np.ndarray, count_a: np.ndarray, count_b: np.ndarray):
        length_a = tokenizers.lengths_a[a]
        end_a, end_b = np.cumsum(length_a), np.cumsum(tokenizers.lengths_b[b])
        shared_a, shared_b = _shared_ends(end_a, end_b)
        window_a, window_b = np.cumsum(count_a), np.cumsum(count_b)
        # Tokens of A in order, each with all tokens of B that overlap it.
        from_b = np.searchsorted(end_b, end_a - length_a, side="right")
        links = np.searchsorted(end_b, end_a) - from_b + 1
        self.pairs = np.repeat(a, links) << SECOND_BITS | b[joined_ranges(from_b, links)]
        self.link_ends = np.cumsum(links)[window_a - 1]
        self.groups = np.diff(np.cumsum(shared_a)[window_a - 1], prepend=0)
        # In a window's text the ids of A in a group come first, then those of B.
        group_a, group_b = np.cumsum(shared_a) - shared_a, np.cumsum(shared_b) - shared_b
        sizes_a, sizes_b = np.bincount(group_a), np.bincount(group_b)
        names = np.empty(len(a) + len(b), np.int64)
        names[np.arange(len(a)) + (np.cumsum(sizes_b) - sizes_b)[group_a]] = 2 * a + shared_a
        names[np.arange(len(b)) + np.cumsum(sizes_a)[group_b]] = 2 * (len(tokenizers.lengths_a) + b) + shared_b
        self.texts = joined_values(tokenizers.names.take(pa.array(names)), window_a + window_b)


def _window_hashes(ids: np.ndarray, first: np.ndarray, count: np.ndarray, salt: int) -> np.ndarray:
    """One 64-bit number per window, made from its ids and their places."""
    place = np.arange(len(ids)) - np.repeat(first, count)
    mixed = (ids.astype(np.uint64) + np.uint64(salt)) * np.uint64(0x9E3779B97F4A7C15) + place.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
    return np.add.reduceat(mixed ^ (mixed >> np.uint64(31)), first)


def anchored_windows(tokenizers: TwoTokenizers, a: np.ndarray, b: np.ndarray) -> tuple[Windows, np.ndarray, np.ndarray]:
    """Cuts two id sequences of the same bytes at their anchors.

    Returns the distinct windows, which of them stands at each place, and the token of A with
    which each place ends.
    """
    end_a, end_b = np.cumsum(tokenizers.lengths_a[a]), np.cumsum(tokenizers.lengths_b[b])
    # Anchors: both have a token that ends here, and A's next one begins with a space (so does B's).
    before_space = np.append(tokenizers.after_space[a[1:]], True)
    anchors, _ = _shared_ends(end_a, end_b)
    anchors &= before_space
    last = [np.flatnonzero(anchors), np.searchsorted(end_b, end_a[anchors])]
    first = [np.concatenate([[0], ends[:-1] + 1]) for ends in last]
    count = [ends - starts + 1 for ends, starts in zip(last, first)]
    salt = 0
    while True:
        hashes = [_window_hashes(ids, *side, salt) for ids, *side in zip((a, b), first, count)]
        _, sample, same = np.unique(hashes[0] * np.uint64(3) + hashes[1], return_index=True, return_inverse=True)
        if all(
            (counts == counts[sample][same]).all() and (ids == ids[joined_ranges(starts[sample][same], counts)]).all()
            for ids, starts, counts in zip((a, b), first, count)
        ):
            break
        salt += 1  # Different windows share a hash: take another one.
    distinct = [ids[joined_ranges(starts[sample], counts[sample])] for ids, starts, counts in zip((a, b), first, count)]
    return Windows(tokenizers, *distinct, *(counts[sample] for counts in count)), same, last[0]


def aligned_block(tokenizers: TwoTokenizers, block: int, doc_ids: list[int | None], texts: list[str | None]) -> pa.RecordBatch:
    """The texts aligned, as one row of ``BLOCK_COLUMNS``."""
    encoded = tokenizers.encode(texts)
    n_a, n_b = ([len(ids[side]) for ids in encoded] for side in (0, 1))
    a, b = (np.fromiter(chain.from_iterable(ids[side] for ids in encoded), np.int64) for side in (0, 1))
    del encoded
    if len(a):
        windows, place, last = anchored_windows(tokenizers, a, b)
        ends = np.searchsorted(last, np.cumsum(n_a) - 1, side="right")
        groups, link_ends = windows.groups, windows.link_ends
        digests = [hashlib.sha256(text[:-1].encode()).hexdigest() if text else ""
                   for text in joined_values(windows.texts.take(pa.array(place)), ends).to_pylist()]
        pairs, linked = np.unique(windows.pairs, return_inverse=True)
        uses = np.repeat(np.bincount(place), np.diff(link_ends, prepend=0))
        counts = np.bincount(linked, uses, len(pairs)).astype(np.int64)
    else:
        place = groups = link_ends = linked = pairs = counts = np.zeros(0, np.int64)
        ends, digests = np.zeros(len(texts), np.int64), [""] * len(texts)
    longs = pa.list_(pa.int64())
    columns = {
        "block": pa.array([block], pa.int64()), "doc_id": pa.array([doc_ids], longs), "n_a": pa.array([n_a], longs),
        "n_b": pa.array([n_b], longs), "groups_sha256": pa.array([digests], pa.list_(pa.string())),
        "window_ends": pa.array([ends], longs), "windows": pa.array([place.astype("<u4").tobytes()]),
        "groups": pa.array([groups.astype("<i8").tobytes()]), "link_ends": pa.array([link_ends.astype("<i8").tobytes()]),
        "links": pa.array([linked.astype("<u4").tobytes()]), "pairs": pa.array([pairs], longs), "counts": pa.array([counts], longs),
    }
    return pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


@lru_cache(maxsize=1)
def _tokenizers(byte_definition: str, piece_model: bytes) -> TwoTokenizers:
    return TwoTokenizers(byte_definition, piece_model)


def aligned_blocks(docs: DataFrame, byte_definition: str, piece_model: bytes) -> DataFrame:
    """All documents in blocks of windows, with the id pairs linked in each block and how often."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers, first = _tokenizers(byte_definition, piece_model), TaskContext.get().partitionId() << 32
        for number, batch in enumerate(text_slices(batches, "text", BLOCK_BYTES), first):
            yield aligned_block(tokenizers, number, batch["doc_id"].to_pylist(), batch["text"].to_pylist())

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(blocks, BLOCK_COLUMNS)


def _document_rows(blocks: pa.Table, counted: pa.Table) -> pa.Table:
    """The documents of one block, given the corpus-wide counts of its id pairs."""
    row = {name: blocks[name][0] for name in blocks.column_names}
    windows, links = (np.frombuffer(row[name].as_py(), "<u4") for name in ("windows", "links"))
    groups, link_ends = (np.frombuffer(row[name].as_py(), "<i8") for name in ("groups", "link_ends"))
    order = np.argsort(counted["pair"].to_numpy())
    ends = row["window_ends"].values.to_numpy()

    def per_document(of_window: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(of_window[windows])])[ends], prepend=0)

    def per_window(of_pair: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(of_pair[order][links])])[link_ends], prepend=0)

    sums = {
        "n_groups": groups, "n_links": np.diff(link_ends, prepend=0),
        "n_best": per_window(counted["best"].to_numpy().astype(np.int64)), "count_sum": per_window(counted["links"].to_numpy()),
    }
    given = {name: row[name].values for name in ("doc_id", "n_a", "n_b", "groups_sha256")}
    columns = given | {name: pa.array(per_document(of_window), pa.int64()) for name, of_window in sums.items()}
    return pa.table({column.split()[0]: columns[column.split()[0]] for column in DOCUMENT_COLUMNS.split(", ")})


def aligned_tokens(docs: DataFrame, byte_definition: str, piece_model: bytes) -> DataFrame:
    """One row per document with what its alignment holds.

    ``n_a`` and ``n_b`` count the tokens of both tokenizers, ``n_groups`` the groups between
    shared token ends, ``n_links`` the pairs of tokens whose bytes overlap; ``n_best`` counts
    the links whose id pair is, over the corpus, the most frequent (ties too) of its B id, and
    ``count_sum`` adds up those frequencies. ``groups_sha256`` is a digest of the groups' ids.

    Null and empty texts, and texts that a tokenizer changes, have no tokens: zeros and an
    empty digest. Rows without ``doc_id`` and repeated rows count each for itself; an empty
    table gives no rows; other columns are left out.
    """
    blocks = stored(aligned_blocks(docs, byte_definition, piece_model), "aligned-blocks", TASK_BLOCKS)
    pairs = blocks.select("block", F.inline(F.arrays_zip(F.col("pairs").alias("pair"), F.col("counts").alias("n"))))
    counts = pairs.groupBy("pair").agg(F.sum("n").alias("links")).withColumn("second", F.col("pair") % (1 << SECOND_BITS))
    highest = counts.groupBy("second").agg(F.max("links").alias("highest"))
    known = stored(counts.join(highest, "second").select("pair", "links", (F.col("links") == F.col("highest")).alias("best")), "id-pairs")
    counted = pairs.select(F.col("block").alias("in_block"), "pair").join(known, "pair")
    # The number of tasks grows with the blocks, so that each task holds only a few of them.
    tasks = blocks.count() // TASK_BLOCKS + 1
    dealt = blocks.drop("pairs", "counts").repartition(tasks, "block").groupBy("block")
    return dealt.cogroup(counted.repartition(tasks, "in_block").groupBy("in_block")).applyInArrow(_document_rows, DOCUMENT_COLUMNS)


def document_alignments(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """All documents aligned between two tokenizers of ``folder`` (by default that named by TOKENIZER_DIR)."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, BYTE_TOKENIZER), encoding="utf-8") as definition:
        byte_definition = definition.read()
    with open(os.path.join(folder, PIECE_TOKENIZER), "rb") as model:
        piece_model = model.read()
    return aligned_tokens(corpus_table(spark, data_dir, "documents"), byte_definition, piece_model)
