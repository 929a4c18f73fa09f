"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept. Between stages the rows are
written once, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.language_id import identify, language_texts
from tidewater.llm.packing import packed_sequences
from tidewater.llm.quality_rules import STANDARD, passes, rule_ledger
from tidewater.llm.secret_scan import scan_secrets, without_secrets
from tidewater.llm.similar import near_duplicates
from tidewater.llm.tables import corpus_table, stored


def apart(docs: DataFrame) -> DataFrame:
    """``text``, and all other columns in one struct, so that none clashes with a stage's working columns."""
    others = [F.col(f"`{name}`") for name in docs.columns if name != "text"]
    return docs.select("text", F.struct(*others).alias("document"))


def together(rows: DataFrame, columns: list[str]) -> DataFrame:
    """The columns that :func:`apart` took apart, in their old order."""
    return rows.select(*[F.col("text") if name == "text" else F.col("document").getField(name).alias(name) for name in columns])


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents whose language cannot be told; null texts and texts without letters are among them."""
    found = identify(apart(docs), language_texts(corpus_table(spark, data_dir, "documents")))
    return together(found.where("not rejected"), docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that fail a rule of the standard policy; null and empty texts have too few words.

    The ledger is stored first: a condition on rows still to be measured would have Spark
    measure them once for every mention of a measurement.
    """
    return together(stored(rule_ledger(apart(docs)), "ledger").where(passes(STANDARD)), docs.columns)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of every group of near duplicates.

    Ids may be missing or repeated, so rows are told apart by keys of their own. Null and
    empty texts are copies of each other.
    """
    keyed = stored(apart(docs).withColumn("row_key", F.monotonically_increasing_id()), "keyed")
    classes = near_duplicates(keyed.select(F.col("row_key").alias("doc_id"), "text"))
    ids = keyed.select("row_key", F.col("document.doc_id").alias("doc_id"))
    members = classes.select(F.col("doc_id").alias("row_key"), "class_id").join(ids, "row_key")
    first = members.groupBy("class_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).alias("first"))
    return together(keyed.join(first.select("first.row_key"), "row_key", "left_semi"), docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces secrets by a mask and counts the characters anew; null texts stay null."""
    masked = together(without_secrets(scan_secrets(apart(docs))), docs.columns)
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Packs the documents into training sequences."""
    return packed_sequences(docs)


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each_class),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents table."""
    docs = corpus_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"stage-{name}")
    return docs
