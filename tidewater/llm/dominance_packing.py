"""Packing whole documents into as few training sequences as possible.

Documents are cut only if they are longer than a sequence. How many pieces have each
length is a histogram no longer than a sequence, whatever the corpus holds; all decisions
are made on it:

1. Dominance reduction (Martello and Toth): if one set of at most three pieces, taken for
   a piece, is at least as good as every other set that could share its sequence, then
   some best packing holds that set. It is fixed for good, as often as its lengths last,
   and the rest gets smaller.
2. What no rule decides is packed best fit, longest first: each piece goes to the fullest
   sequence that still has room for it.

Only the histogram reaches Spark's driver; every piece looks up its place by its length and
its number among the pieces of that length.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.bpe import tokenizer_json
from tidewater.llm.packing import length_histogram, placed, token_pieces
from tidewater.llm.tables import corpus_table, stored

SEQUENCE_TOKENS = 4096


def _smallest(lengths: np.ndarray, counts: np.ndarray, how_many: int) -> list[int]:
    """The smallest pieces, each as often as it is there."""
    found: list[int] = []
    for n, count in zip(lengths[:how_many].tolist(), counts[:how_many].tolist()):
        found += [n] * min(count, how_many - len(found))
    return found


def dominating_set(left: np.ndarray, piece: int, size: int) -> list[int] | None:
    """The pieces that may share a sequence with ``piece`` for good; None if no rule decides.

    ``left`` counts the pieces of each length, ``piece`` included. With the one named first
    out of the way, ``room`` is what it leaves free:

    * nothing else fits: it stands alone;
    * the longest other piece that fits fills the room, or no two others fit together, or no
      two that fit are longer together than it: that piece;
    * no three others fit, and the longest pair (a, b) holds the longest single piece a,
      while two pieces both longer than b never fit: that pair.
    """
    others = left.copy()
    others[piece] -= 1
    room = size - piece
    lengths = np.flatnonzero(others[: room + 1])
    if not len(lengths):
        return []
    counts, longest = others[lengths], int(lengths[-1])
    small = _smallest(lengths, counts, 3)
    if longest == room or len(small) < 2 or small[0] + small[1] > room:
        return [longest]
    if len(small) == 3 and sum(small) <= room:
        return None
    # For each b the longest partner that fits; b itself only if it is there twice.
    partner = np.searchsorted(lengths, room - lengths, side="right") - 1
    alone = (partner == np.arange(len(lengths))) & (counts < 2)
    partner = np.where(alone, partner - 1, partner)
    sums = np.where(partner >= 0, lengths[partner] + lengths, 0)
    best = int(sums.max())
    if longest >= best:
        return [longest]
    b = best - longest
    # The pair must hold the longest piece; b must be there besides it.
    if b < 1 or others[b] < 1 + (b == longest):
        return None
    longer = lengths > b
    above = _smallest(lengths[longer], counts[longer], 2)
    return [longest, b] if len(above) < 2 or sum(above) > room else None


def reduce_by_dominance(left: np.ndarray) -> list[tuple[list[int], int]]:
    """Takes dominating sets out of ``left`` until no rule decides; returns each with its repeats.

    A set stays dominating while its lengths last, as taking pieces away never makes another
    set better. So it is fixed as often as possible at once.
    """
    size = len(left) - 1
    fixed: list[tuple[list[int], int]] = []
    changed = True
    while changed:
        changed = False
        for piece in np.flatnonzero(left)[::-1].tolist():
            while left[piece]:
                others = dominating_set(left, piece, size)
                if others is None:
                    break
                pieces = [piece, *others]
                repeats = min(int(left[n]) // pieces.count(n) for n in pieces)
                for n in pieces:
                    left[n] -= repeats
                fixed.append((pieces, repeats))
                changed = True
    return fixed


def best_fit(left: np.ndarray) -> list[tuple[list[tuple[int, int]], int]]:
    """Best fit, longest first: sequences as (length, copies) pairs, each with its repeats.

    Sequences with the same content are handled together, so the work depends on the number
    of different lengths and not on the number of pieces.
    """
    size = len(left) - 1
    # Free room -> sequences with that much room: their content and how many there are.
    open_: dict[int, list[tuple[list[tuple[int, int]], int]]] = {}

    def fill(content: list[tuple[int, int]], room: int, repeats: int, n: int, pieces: int) -> int:
        """Gives equal sequences as many pieces as fit, one after the other; returns the pieces left over."""
        each = room // n
        full, rest = divmod(min(pieces, each * repeats), each)
        last = int(rest > 0)
        for copies, sequences in ((each, full), (rest, last), (0, repeats - full - last)):
            if sequences:
                grown = [*content, (n, copies)] if copies else content
                open_.setdefault(room - n * copies, []).append((grown, sequences))
        return pieces - full * each - rest

    for n in np.flatnonzero(left)[::-1].tolist():
        pieces = int(left[n])
        for room in sorted(r for r in open_ if r >= n):
            for content, repeats in open_.pop(room):
                if pieces:
                    pieces = fill(content, room, repeats, n, pieces)
                else:
                    open_.setdefault(room, []).append((content, repeats))
            if not pieces:
                break
        if pieces:
            fill([], size, -(-pieces // (size // n)), n, pieces)
    return [sequence for sequences in open_.values() for sequence in sequences]


def fewest_sequences(histogram: np.ndarray) -> pd.DataFrame:
    """Places for all pieces: one row per length of every kind of sequence (see ``placed``)."""
    left = histogram.copy()
    kinds = [([(n, pieces.count(n)) for n in sorted(set(pieces), reverse=True)], repeats)
             for pieces, repeats in reduce_by_dominance(left)]
    kinds += best_fit(left)
    rows, numbered, sequence = [], [0] * len(histogram), 0
    for content, repeats in kinds:
        offset = 0
        for n, copies in content:
            rows.append((n, numbered[n], copies, sequence, offset))
            numbered[n] += copies * repeats
            offset += n * copies
        sequence += repeats
    return pd.DataFrame(rows, columns=["length", "first", "copies", "sequence", "offset"])


def whole_document_sequences(docs: DataFrame, tokenizer: str | None = None, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Packs all documents: one row per piece with its sequence and offset.

    Null and empty texts are packed as their closing id alone; documents without ``doc_id``
    and repeated rows are packed each for itself; pieces of one length may change places, so
    ties fall in any order; an empty table gives no rows. Other columns are left out.
    """
    pieces = stored(token_pieces(docs, tokenizer_json(tokenizer), size), "whole-pieces")
    packed = placed(pieces, fewest_sequences(length_histogram(pieces, size)))
    return packed.withColumn("piece", F.expr(f"start div {size}").cast("int"))


def whole_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into as few sequences of at most 4096 tokens as possible."""
    return whole_document_sequences(corpus_table(spark, data_dir, "documents")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )
