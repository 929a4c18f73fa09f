"""Toxicity of documents and of their sentences, learnt from document labels alone.

A document is taken as toxic if at least one of its sentences is: sentence probabilities
are combined by noisy-or, 1 - (1 - p1)(1 - p2)..., and the word weights behind them are
fitted to the labels of whole documents. The fitted sentence scores then show which
sentences make a document toxic.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.language_id import held_out
from tidewater.llm.tables import added, corpus_table, small_batches, with_columns

#: At most so many labelled documents of either label are learnt from.
SAMPLE_PER_LABEL = 2_500
#: Words and word beginnings count if so many of the documents learnt from hold them.
LEAST_DOCUMENTS = 4
BEGINNINGS = (4, 5, 6, 7)
STEPS = 150
DECAY = 2e-5

SENTENCE = re.compile(r"[^.!?\n]+")
WORD = re.compile(r"\w+")


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of words and of word beginnings (written with a closing ``*``)."""

    weights: dict[str, float]
    bias: float


def features(word: str) -> list[str]:
    """A word and its beginnings."""
    return [word, *(f"{word[:n]}*" for n in BEGINNINGS if len(word) > n)]


def fit(texts: list[str | None], labels: list[int], steps: int = STEPS) -> ToxicityModel:
    """Fits word weights to document labels through noisy-or over the sentences.

    Full-batch gradient steps with per-weight step sizes. Without documents of both
    labels the model gives every text the same score.
    """
    if len(set(labels)) < 2:
        return ToxicityModel({}, 5.0 if labels and labels[0] else -12.0)
    documents = [[WORD.findall(s.lower()) for s in SENTENCE.findall(text or "")] for text in texts]
    spread = Counter(f for d in documents for f in {f for w in {w for s in d for w in s} for f in features(w)})
    index = {f: i for i, f in enumerate(sorted(f for f, n in spread.items() if n >= LEAST_DOCUMENTS))}
    known: dict[str, list[int]] = {}
    columns, sentence_of, document_of = [], [], []
    for number, document in enumerate(documents):
        for sentence in document or [[]]:
            for word in sentence:
                if word not in known:
                    known[word] = [index[f] for f in features(word) if f in index]
                columns += known[word]
                sentence_of += [len(document_of)] * len(known[word])
            document_of.append(number)
    column, sentence, document = (np.array(x, np.int64) for x in (columns, sentence_of, document_of))
    label = np.array(labels, float)
    share = np.where(label == 1, 0.5 / label.sum(), 0.5 / (len(label) - label.sum()))
    weights, bias = np.zeros(len(index) + 1), -4.0
    weights[-1] = bias
    momentum, size = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        z = np.bincount(sentence, weights[column], len(document)) + weights[-1]
        p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        clean = np.exp(np.bincount(document, np.log1p(-np.minimum(p, 1 - 1e-9)), len(label)))
        toxic = np.maximum(1 - clean, 1e-9)
        # Slope of the log-likelihood by each sentence's z.
        slope = p * np.where(label == 1, clean / toxic, -1.0)[document] * share[document]
        gradient = np.append(np.bincount(column, slope[sentence], len(index)), slope.sum())
        gradient[:-1] -= DECAY * weights[:-1]
        momentum = 0.9 * momentum + 0.1 * gradient
        size = 0.99 * size + 0.01 * gradient**2
        weights += 0.1 * (momentum / (1 - 0.9**step)) / (np.sqrt(size / (1 - 0.99**step)) + 1e-8)
    return ToxicityModel({f: float(weights[i]) for f, i in index.items() if abs(weights[i]) > 0.01}, float(weights[-1]))


class WordWeights(dict):
    """Total weight of each word, worked out when it is first met."""

    def __init__(self, model: ToxicityModel):
        self.model = model

    def __missing__(self, word: str) -> float:
        if len(self) > 500_000:
            self.clear()
        self[word] = total = sum(self.model.weights.get(f, 0.0) for f in features(word))
        return total


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Adds ``score`` (0 to 1) and ``toxic_sentences`` to every row.

    ``toxic_sentences`` lists start, end (code points, end exclusive) and score of the
    sentences whose own score is 0.5 or more. Null and empty texts, and texts without a
    sentence, count as one sentence without words.
    """
    docs = docs.drop("score", "toxic_sentences")
    schema = added(docs.schema, "score double, toxic_sentences array<struct<start:int,end:int,score:double>>")
    found_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight = WordWeights(model).__getitem__

        def rate(text: str | None) -> tuple[float, list[dict]]:
            sentences = list(SENTENCE.finditer(text or ""))
            z = np.array([sum(map(weight, WORD.findall(s[0].lower()))) for s in sentences] or [0.0]) + model.bias
            p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
            found = [
                {"start": sentences[i].start(), "end": sentences[i].end(), "score": float(p[i])}
                for i in np.flatnonzero(p >= 0.5) if sentences
            ]
            return float(1 - np.exp(np.log1p(-np.minimum(p, 1 - 1e-12)).sum())), found

        for batch in small_batches(batches):
            total, found = zip(*map(rate, batch["text"].to_pylist()))
            yield with_columns(batch, {"score": pa.array(total, pa.float64()), "toxic_sentences": pa.array(found, found_type)})

    return docs.mapInArrow(predict, schema)


def labelled_sample(docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> tuple[list, list]:
    """Texts and labels of a bounded sample: the first documents of either label by a hash of their id."""
    usable = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out())
    usable = usable.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = [usable.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id")).limit(per_label) for label in (0, 1)]
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen[0].unionAll(chosen[1])), "doc_id")
    found = sorted(rows.toLocalIterator(), key=lambda r: (r["doc_id"], r["text"] or ""))
    return [r["text"] for r in found], [r["toxic"] for r in found]


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learnt from the labels of those not held out."""
    docs = corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit(*labelled_sample(docs, corpus_table(spark, data_dir, "labels")))
    return score(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.size("toxic_sentences").alias("n_toxic_sentences"),
    )
