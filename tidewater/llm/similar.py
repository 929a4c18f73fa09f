"""Near-duplicate join on the Jaccard similarity of word shingles.

Documents are candidates for each other if a band of their MinHash values agrees. The
values of candidates are then compared a few at a time; as soon as the share that agrees
makes it too unlikely that the texts reach the wanted similarity (by the posterior of a
uniform prior), the pair is dropped. What survives is verified on the shingles themselves.

Equal texts are joined once and counted. Large groups are cut into blocks, every pair of
blocks is compared in a task of its own, and tasks hand on counts and a spanning tree of
links instead of pairs.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.tables import corpus_table, small_batches, stored
from tidewater.session import shuffle_partitions

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_VALUES = 25, 5
#: MinHash values compared before each look at the posterior, and the chance at which a pair is dropped.
STEP = 25
TOLERANCE = 1e-6
#: Documents per block of a large group.
BLOCK = 400
#: Columns of the shingle matrix held at once while overlaps are counted.
MATRIX_COLUMNS = 8192

WORD = re.compile(r"\w+")
_random = np.random.default_rng(20)
FACTORS = _random.integers(1, 1 << 63, BANDS * BAND_VALUES, np.uint64) * 2 + 1
SHIFTS = _random.integers(0, 1 << 63, BANDS * BAND_VALUES, np.uint64)
PLACES = np.array([1, 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5], np.uint64)


class WordHashes(dict):
    """64-bit hash of each word, worked out when it is first met."""

    def __missing__(self, word: str) -> int:
        if len(self) > 500_000:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


def digest(words: list[str], text: str | None) -> bytes:
    """Tells texts apart by their words, or by all their characters if they have none."""
    return blake2b((" ".join(words) or f"\n{text or ''}").encode("utf-8", "replace"), digest_size=16).digest()


def shingles(words: list[str], hashes: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of all runs of five words; shorter texts are one shingle."""
    values = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    values ^= values >> np.uint64(29)
    span = min(SHINGLE_WORDS, len(words))
    runs = sum(values[i : len(values) - span + 1 + i] * PLACES[i] for i in range(span))
    return np.unique(runs ^ (runs >> np.uint64(32)))


def minhash(values: np.ndarray) -> np.ndarray:
    """The smallest value of the shingles under each of the hash functions, as 32 bits."""
    smallest = np.full(len(FACTORS), (1 << 64) - 1, np.uint64)
    for start in range(0, len(values), 4096):
        part = values[start : start + 4096]
        smallest = np.minimum(smallest, (part * FACTORS[:, None] + SHIFTS[:, None]).min(axis=1))
    return (smallest >> np.uint64(32)).astype("<u4")


def short(values: np.ndarray) -> bytes:
    """Half of each value: enough to compare texts that are verified later."""
    return values.astype("<u2").tobytes()


def fewest_agreeing(similarity: float, tolerance: float, steps: Iterable[int]) -> dict[int, int]:
    """For each number of compared values, how many must agree for a pair to stay.

    With a uniform prior, the chance that the similarity is at least s after m of n values
    agreed equals that of at most m successes in n + 1 trials with chance s.
    """
    least = {}
    for n in steps:
        total, m = 0.0, -1
        while total < tolerance:
            m += 1
            total += math.comb(n + 1, m) * similarity**m * (1 - similarity) ** (n + 1 - m)
        least[n] = m
    return least


def likely_pairs(left: np.ndarray, right: np.ndarray, least: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of the pairs that survive the incremental comparison."""
    i, j = (x.ravel() for x in np.indices((len(left), len(right)), np.int32))
    agreed, start = np.zeros(len(i), np.int32), 0
    for n, fewest in least.items():
        for k in range(start, n):
            agreed += left[i, k] == right[j, k]
        stay = agreed >= fewest
        i, j, agreed, start = i[stay], j[stay], agreed[stay], n
    return i, j


def overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Number of shared shingles for each pair of a left and a right set."""
    def flat(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        return np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])

    (a, rows_a), (b, rows_b) = flat(left), flat(right)
    shared = np.intersect1d(a, b)
    total = np.zeros((len(left), len(right)), np.float32)

    def columns(values: np.ndarray, rows: np.ndarray, part: np.ndarray, size: int) -> np.ndarray:
        place = np.minimum(np.searchsorted(part, values), len(part) - 1)
        hit = part[place] == values
        matrix = np.zeros((size, len(part)), np.float32)
        matrix[rows[hit], place[hit]] = 1
        return matrix

    for start in range(0, len(shared), MATRIX_COLUMNS):
        part = shared[start : start + MATRIX_COLUMNS]
        total += columns(a, rows_a, part, len(left)) @ columns(b, rows_b, part, len(right)).T
    return total


def spanning_roots(size: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """The smallest member of each row's connected group."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[i], root[j])
        before = root.copy()
        np.minimum.at(root, i, low)
        np.minimum.at(root, j, low)
        root = root[root]
        if (root == before).all():
            return root


def sketch(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``node`` (digest of the words), ``minhash`` and ``bands`` of every text.

    Texts without words are told apart by their characters and have no bands.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in small_batches(batches):
            rows = []
            for text in batch["text"].to_pylist():
                words = WORD.findall((text or "").lower())
                node = digest(words, text)
                values = minhash(shingles(words, hashes)) if words else np.zeros(0, "<u4")
                bands = [
                    xxhash.xxh64_intdigest(values[n * BAND_VALUES : (n + 1) * BAND_VALUES].tobytes(), n) - (1 << 63)
                    for n in range(BANDS if words else 0)
                ]
                rows.append((node, short(values), bands))
            node, values, bands = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(node, pa.binary()), pa.array(values, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                ["doc_id", "node", "minhash", "bands"],
            )

    docs = docs.select(F.col("doc_id").cast("long"), "text")
    return docs.mapInArrow(read, "doc_id long, node binary, minhash binary, bands array<long>")


def compared_in_blocks(
    members: DataFrame, group: str, details: DataFrame, compare: Callable[[list[dict], int], Iterator[tuple]], schema: str
) -> DataFrame:
    """Runs ``compare`` on every pair of blocks of every group with two members or more.

    Members are dealt to blocks by a hash of their node, so that no task holds a whole
    large group; ``details`` of a node join only where it has something to be compared
    with. ``compare`` gets the rows of a pair of blocks, those of the first block first,
    and their number (all rows, if it is one block by itself).
    """
    sizes = members.groupBy(group).count().where("count > 1").select(group, F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(
        F.least(F.col("block"), other).alias("first"), F.greatest(F.col("block"), other).alias("second")
    ))
    dealt = (
        members.select(group, "node").join(sizes, group).withColumn("block", own)
        .select(group, "node", "block", F.explode(pairs).alias("pair")).select(group, "node", "block", "pair.first", "pair.second")
    )
    keys = [group, "first", "second"]
    task_rows = (
        dealt.join(details, "node").repartition(shuffle_partitions(members.sparkSession), *keys)
        .sortWithinPartitions(*keys, "block", "node")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [column.split()[0] for column in schema.split(", ")]
        kinds = {"binary": pa.binary(), "long": pa.int64()}
        types = [kinds[column.split()[1]] for column in schema.split(", ")]

        def finished(rows: list[dict]) -> list[tuple]:
            first = sum(row["block"] == rows[0]["first"] for row in rows)
            return list(compare(rows, first)) if len(rows) > 1 else []

        held, found = [], []
        for batch in batches:
            for row in batch.to_pylist():
                if held and any(row[k] != held[0][k] for k in keys):
                    found += finished(held)
                    held = []
                if not held or (row["block"], row["node"]) != (held[-1]["block"], held[-1]["node"]):
                    held.append(row)
            if len(found) > 5000:
                yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(zip(*found), types)], names)
                found = []
        found += finished(held) if held else []
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(zip(*found), types)], names)

    return task_rows.mapInArrow(run, schema)


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its connected group, for all linked nodes.

    Links (node, root) are rewired in turns: every node hands its smallest neighbour to its
    larger neighbours, then to its smaller ones, until nothing changes. The groups end as
    stars around their smallest node.
    """
    def rewired(edges: DataFrame) -> DataFrame:
        both = edges.unionAll(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("low")).withColumn("low", F.least("low", "node"))
        large = both.join(least, "node").where("root > node").select(F.col("root").alias("node"), F.col("low").alias("root")).distinct()
        least = large.groupBy("node").agg(F.min("root").alias("low"))
        small = large.join(least, "node").select(F.col("root").alias("node"), F.col("low").alias("root"))
        return small.unionAll(least.select("node", F.col("low").alias("root"))).where("node != root").distinct()

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first())

    edges = stored(links.where("node != root").distinct(), "links")
    before, now = None, state(edges)
    while now != before:
        edges = stored(rewired(edges), "links")
        before, now = now, state(edges)
    return edges


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, tolerance: float = TOLERANCE) -> DataFrame:
    """One row per document: ``doc_id``, ``class_id``, ``n_links`` and ``class_size``.

    Documents are linked if the Jaccard similarity of their five-word shingles (lower-case
    words) is at least ``similarity``; ``n_links`` counts the linked documents, copies
    included. ``class_id`` is the smallest doc_id of the documents reached by links. Texts
    of fewer than five words are one shingle; texts without words (null: empty) are linked
    to equal texts only, and so are texts that occur without doc_id alone. Repeated rows
    count as copies.
    """
    sketched = stored(sketch(docs), "sketches")
    texts = sketched.groupBy("node").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
    least = fewest_agreeing(similarity, tolerance, range(STEP, BANDS * BAND_VALUES + 1, STEP))

    def link_candidates(rows: list[dict], first: int) -> Iterator[tuple]:
        values = np.stack([np.frombuffer(row["minhash"], "<u2") for row in rows])
        one_block = first == len(rows)
        i, j = likely_pairs(values[:first], values if one_block else values[first:], least)
        root = spanning_roots(len(rows), i, j if one_block else j + first)
        for n in np.flatnonzero(root != np.arange(len(rows))):
            yield rows[n]["node"], rows[root[n]]["node"]

    # Copies have equal values and bands, so one of each is enough.
    distinct = sketched.where(F.size("bands") > 0)
    members = distinct.select("node", F.explode("bands").alias("band")).distinct()
    values = distinct.groupBy("node").agg(F.min("minhash").alias("minhash"))
    candidates = connected(compared_in_blocks(members, "band", values, link_candidates, "node binary, root binary"))

    def link_verified(rows: list[dict], first: int) -> Iterator[tuple]:
        values = np.stack([np.frombuffer(row["minhash"], "<u2") for row in rows])
        sets = [np.frombuffer(row["shingles"], "<u8") for row in rows]
        size, copies = np.array([len(s) for s in sets]), np.array([row["copies"] for row in rows])
        one_block = first == len(rows)
        others = slice(None) if one_block else slice(first, None)
        i, j = likely_pairs(values[:first], values[others], least)
        shared = overlaps(sets[:first], sets[others])[i, j]
        j = j if one_block else j + first
        linked = (shared >= similarity * (size[i] + size[j] - shared) - 1e-6) & (i != j)
        i, j = i[linked], j[linked]
        links = np.bincount(i, copies[j], len(rows))
        if not one_block:
            links += np.bincount(j, copies[i], len(rows))
        root = spanning_roots(len(rows), i, j)
        for n in np.flatnonzero(links):
            yield rows[n]["node"], rows[root[n]]["node"], int(links[n])

    grouped = candidates.unionAll(candidates.select(F.col("root").alias("node"), "root").distinct())
    chosen = grouped.join(texts, "node")
    verified = stored(compared_in_blocks(
        chosen, "root", with_shingles(docs, chosen), link_verified, "node binary, other binary, links long"
    ), "verified")
    links = verified.groupBy("node").agg(F.sum("links").alias("links"))
    classes = connected(verified.select("node", F.col("other").alias("root")))
    labelled = (
        texts.join(links, "node", "left").join(classes, "node", "left")
        .withColumn("root", F.coalesce("root", "node")).withColumn("links", F.coalesce("links", F.lit(0)))
    )
    ids = labelled.groupBy("root").agg(F.min("first_id").alias("class_id"), F.sum("copies").alias("class_size"))
    of_text = labelled.join(ids, "root").select("node", "class_id", "class_size", (F.col("links") + F.col("copies") - 1).alias("n_links"))
    return sketched.select("doc_id", "node").join(of_text, "node").select("doc_id", "class_id", "n_links", "class_size")


def with_shingles(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """Adds MinHash values and shingles to the chosen texts, read from one document of each."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in small_batches(batches):
            words = [WORD.findall((text or "").lower()) for text in batch["text"].to_pylist()]
            # An id that stands for several texts brings all of them; only the chosen one counts.
            right = [digest(own, None) == node for own, node in zip(words, batch["node"].to_pylist())]
            batch, sets = batch.filter(pa.array(right)), [shingles(own, hashes) for own, good in zip(words, right) if good]
            yield pa.RecordBatch.from_arrays(
                [batch["node"], batch["copies"], pa.array([short(minhash(s)) for s in sets], pa.binary()),
                 pa.array([s.astype("<u8").tobytes() for s in sets], pa.binary())],
                ["node", "copies", "minhash", "shingles"],
            )

    texts = docs.select(F.col("doc_id").cast("long").alias("first_id"), "text").join(chosen, "first_id")
    return texts.select("node", "copies", "text").mapInArrow(
        read, "node binary, copies long, minhash binary, shingles binary"
    )


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class and number of links of every document."""
    return near_duplicates(corpus_table(spark, data_dir, "documents"))
