"""Language identification by compression.

A text is compressed with one zstandard dictionary per language, each made of raw text
in that language. The language whose dictionary leaves the fewest bytes is the answer;
if the runner-up comes too close, the text is rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.tables import added, corpus_table, small_batches, with_columns

UNKNOWN = "und"
#: At most so many documents of each language, and so many characters of them, make its dictionary.
SAMPLE_DOCUMENTS = 200
DICTIONARY_CHARS = 30_000
#: Longer texts are compressed in blocks, so that they cannot serve as their own dictionary.
BLOCK_CHARS = 2_000
#: A text is rejected if the best language saves less than this share against the next one.
LEAST_MARGIN = 0.001

NOT_LETTERS = re.compile(r"[\W\d_]+")


def letters_only(text: str | None) -> str:
    """Lower-case words parted by single spaces; empty if no letter is among them, as in ``½``."""
    letters = NOT_LETTERS.sub(" ", (text or "").lower()).strip()
    return letters if any(map(str.isalpha, letters)) else ""


def language_texts(docs: DataFrame, documents: int = SAMPLE_DOCUMENTS, chars: int = DICTIONARY_CHARS) -> dict[str, str]:
    """Raw dictionary text per language from a bounded sample of labelled documents.

    Takes documents in the order of a hash of their text, so the sample does not depend
    on how the table is stored. Rows without language or text are not used.
    """
    labelled = docs.where("lang is not null and text is not null").select("lang", "text")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("text"), "text")
    sample = labelled.withColumn("place", F.row_number().over(order)).where(F.col("place") <= documents)
    texts: dict[str, str] = {}
    for row in sample.select("lang", "place", F.substring("text", 1, chars).alias("text")).orderBy("lang", "place").toLocalIterator():
        cleaned = letters_only(row["text"])
        texts[row["lang"]] = f"{texts.get(row['lang'], '')} {cleaned}"[:chars]
    return {lang: text for lang, text in texts.items() if text.strip()}


def identify(docs: DataFrame, languages: dict[str, str], least_margin: float = LEAST_MARGIN) -> DataFrame:
    """Adds ``lang_pred``, ``score`` (0 to 1) and ``rejected`` to every row.

    ``score`` is the share of bytes that the best language saves against the next one,
    ten times over and at most 1. Null texts and texts without letters are ``und`` with
    score 0 and rejected; of equal sizes the first language by name wins, and the text
    is rejected. Without any language every text is ``und``.
    """
    names = sorted(languages)
    docs = docs.drop("lang_pred", "score", "rejected")
    schema = added(docs.schema, "lang_pred string, score double, rejected boolean")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        # Words are short: matches of three bytes and an optimal parse tell languages apart best.
        settings = zstandard.ZstdCompressionParameters.from_level(3, min_match=3, strategy=zstandard.STRATEGY_BTOPT)
        compress = []
        for name in names:
            dictionary = zstandard.ZstdCompressionDict(languages[name].encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            dictionary.precompute_compress(compression_params=settings)
            compress.append(zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings).compress)

        def language(text: str | None) -> tuple[str, float, bool]:
            letters = letters_only(text)
            if not letters or not names:
                return UNKNOWN, 0.0, True
            blocks = [letters[i : i + BLOCK_CHARS].encode() for i in range(0, len(letters), BLOCK_CHARS)]
            sizes = sorted((sum(len(one(block)) for block in blocks), name) for one, name in zip(compress, names))
            margin = 1 - sizes[0][0] / sizes[1][0] if len(sizes) > 1 else 1.0
            return sizes[0][1], min(1.0, 10 * margin), margin < least_margin

        for batch in small_batches(batches):
            rows = [language(text) for text in batch["text"].to_pylist()]
            lang, score, rejected = zip(*rows)
            yield with_columns(batch, {
                "lang_pred": pa.array(lang, pa.string()), "score": pa.array(score, pa.float64()),
                "rejected": pa.array(rejected, pa.bool_()),
            })

    return docs.mapInArrow(predict, schema)


def held_out(doc_id: str = "doc_id") -> Column:
    """Marks the documents that are kept from learning: a fifth, chosen by their id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from the labelled ones that are not held out."""
    docs = corpus_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    languages = language_texts(docs.where(~held_out()))
    return identify(docs.select("doc_id", "text"), languages).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected"
    )
