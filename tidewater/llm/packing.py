"""Packing tokenized documents into training sequences of one length.

Documents longer than a sequence fill whole sequences first, so that every document
leaves at most one shorter rest. How often each rest length occurs is a histogram no
longer than a sequence, whatever the corpus holds. Non-negative least squares solves how
often to use each combination of up to three lengths that fill a sequence exactly; the
solution is rounded, and what it leaves over is packed greedily, longest first. Only the
histogram reaches Spark's driver: every piece then looks up its place by its length and
its number among the pieces of that length.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.bpe import tokenizer_json
from tidewater.llm.tables import corpus_table, stored
from tidewater.llm.text_ids import text_ids, text_slices

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
SOLVER_STEPS = 100
PIECE_COLUMNS = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, part int, number long"
)


def token_pieces(docs: DataFrame, definition: str, size: int = SEQUENCE_TOKENS, end: int = END_OF_DOCUMENT) -> DataFrame:
    """Cuts every document's ids, closed by ``end``, into full sequences and a shorter rest.

    ``part`` and ``number`` count the pieces of one length within a task. A null text has
    no ids but the closing one.
    """
    closing = np.array([end], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = text_ids(definition), TaskContext.get().partitionId()
        seen = [0] * (size + 1)
        for batch in text_slices(batches, "text"):
            rows, begin = [], 0
            all_ids, ends = encoder(batch["text"])
            for doc_id, end_of_text in zip(batch["doc_id"].to_pylist(), ends.tolist()):
                ids, begin = all_ids[begin:end_of_text].astype("<u4").tobytes() + closing, end_of_text
                for start in range(0, len(ids), 4 * size):
                    piece = ids[start : start + 4 * size]
                    length = len(piece) // 4
                    rows.append((doc_id, start // 4, length, crc32(piece), len(ids) // 4, part, seen[length]))
                    seen[length] += 1
            kinds = [pa.int64()] * 5 + [pa.int32(), pa.int64()]
            names = [column.split()[0] for column in PIECE_COLUMNS.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(zip(*rows), kinds)], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECE_COLUMNS)


def length_combinations(lengths: np.ndarray, size: int) -> np.ndarray:
    """All combinations of one to three of the lengths (a >= b >= c, 0: none) that add up to ``size``."""
    present = np.zeros(size + 1, bool)
    present[lengths] = True
    present[0] = True
    found = []
    for a in lengths[::-1]:
        b = np.arange(min(a, size - a), -1, -1)
        c = size - a - b
        fits = (c <= b) & present[b] & present[np.minimum(c, size)]
        found.append(np.stack([np.full(fits.sum(), a), b[fits], c[fits]], axis=1))
    return np.concatenate(found) if found else np.zeros((0, 3), int)


def solve_repeats(combinations: np.ndarray, histogram: np.ndarray, steps: int = SOLVER_STEPS) -> np.ndarray:
    """Non-negative least squares: how often to use each combination to use up the histogram.

    Multiplicative updates keep every count at or above zero and need only sums over the
    three lengths of each combination.
    """
    used = combinations > 0

    def back(values: np.ndarray) -> np.ndarray:
        return (values[combinations] * used).sum(axis=1)

    def forward(repeats: np.ndarray) -> np.ndarray:
        total = np.bincount(combinations.ravel(), (repeats[:, None] * used).ravel(), len(histogram))
        total[0] = 0
        return total

    repeats = np.ones(len(combinations))
    wanted = back(histogram.astype(float))
    for _ in range(steps):
        repeats *= wanted / np.maximum(back(forward(repeats)), 1e-12)
    return repeats


def packing_plan(histogram: np.ndarray) -> pd.DataFrame:
    """Places for all pieces: one row per slot of a repeated combination.

    Pieces of ``length`` numbered from ``first`` on go, in order, to sequences
    ``sequence``, ``sequence + 1`` and so on, each at ``offset``.
    """
    size = len(histogram) - 1
    left = [int(n) for n in histogram]
    uses: list[tuple[tuple[int, ...], int]] = []
    combinations = length_combinations(np.flatnonzero(histogram), size)
    if len(combinations):
        # Rounding the running total keeps the sums of neighbouring combinations right.
        running = np.floor(np.cumsum(solve_repeats(combinations, histogram)) + 0.5)
        repeats = np.diff(running, prepend=0).astype(int)
        for row in np.flatnonzero(repeats):
            lengths = tuple(int(n) for n in combinations[row] if n)
            times = min(int(repeats[row]), *(left[n] // lengths.count(n) for n in lengths))
            if times:
                uses.append((lengths, times))
                for n in lengths:
                    left[n] -= times
    longest = size
    while longest:
        if not left[longest]:
            longest -= 1
            continue
        lengths, taken, room, n = [], {}, size, longest
        while n:
            if left[n] > taken.get(n, 0):
                lengths.append(n)
                taken[n] = taken.get(n, 0) + 1
                room -= n
                n = min(n, room)
            else:
                n -= 1
        times = min(left[n] // k for n, k in taken.items())
        uses.append((tuple(lengths), times))
        for n, k in taken.items():
            left[n] -= k * times
    rows, numbered, sequence = [], [0] * (size + 1), 0
    for lengths, times in uses:
        offset = 0
        for n in lengths:
            rows.append((n, numbered[n], sequence, offset))
            numbered[n] += times
            offset += n
        sequence += times
    return pd.DataFrame(rows, columns=["length", "first", "sequence", "offset"])


def length_histogram(pieces: DataFrame, size: int) -> np.ndarray:
    """How many pieces have each length from 0 to ``size``."""
    histogram = np.zeros(size + 1, np.int64)
    for row in pieces.groupBy("length").agg(F.count("*").alias("n")).collect():
        histogram[row["length"]] = row["n"]
    return histogram


def placed(pieces: DataFrame, plan: pd.DataFrame) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to stored pieces by a plan of places for each length.

    A plan's row places the pieces of ``length`` numbered from ``first`` on, in order, in
    ``sequence`` and those after it; ``copies`` pieces (1 if there is no such column) stand
    one behind the other from ``offset`` in each.
    """
    counts = pieces.groupBy("length", "part").agg(F.count("*").alias("pieces"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.withColumn("earlier", F.coalesce(F.sum("pieces").over(before), F.lit(0)))
    plan = plan.assign(copies=plan["copies"] if "copies" in plan else 1).sort_values(["length", "first"])
    keys = (plan["length"].to_numpy(np.int64) << 48) + plan["first"].to_numpy(np.int64)
    first, copies, sequence, offset = (plan[c].to_numpy(np.int64) for c in ("first", "copies", "sequence", "offset"))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        length, number = length.to_numpy(), number.to_numpy()
        row = np.searchsorted(keys, (length << 48) + number, side="right") - 1
        there, behind = np.divmod(number - first[row], copies[row])
        return pd.DataFrame({"sequence_id": sequence[row] + there, "offset": offset[row] + behind * length})

    numbered = pieces.join(starts.select("length", "part", "earlier"), ["length", "part"])
    return numbered.withColumn("place", place("length", F.col("earlier") + F.col("number"))).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "place.sequence_id", "place.offset"
    )


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to stored pieces; offsets have no gaps."""
    return placed(pieces, packing_plan(length_histogram(pieces, size)))


def packed_sequences(docs: DataFrame, tokenizer: str | None = None, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Packs all documents: one row per piece with its sequence and offset.

    Null and empty texts are packed as their closing id alone; repeated rows are packed
    each for itself; an empty table gives no rows.
    """
    return pack(stored(token_pieces(docs, tokenizer_json(tokenizer), size), "pieces"), size)


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return packed_sequences(corpus_table(spark, data_dir, "documents"))
