"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document; the ledger stores the measurements and one
bit per failed rule. A policy is a versioned set of rules: it keeps a document if none of
its bits is set. Trying another policy, or asking what dropping a rule would change, reads
only the bits and never the texts again.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.tables import corpus_table

NOT_WORDS = "[\\x20\\x09-\\x0D]+"
SYMBOLS = "#*$%&|<>"
#: Words per window in which repetition is looked for.
WINDOW = 5
#: Low bits of a window's hash that hold its place in the text.
PLACE = (1 << 30) - 1

MEASUREMENTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_stutters")
#: Rules in the order of their bits. Each is true if the document fails.
RULES = {
    "few_words": "n_words < 10",
    "repeated_words": "100 * n_repeat_words > 20 * n_words",
    "many_symbols": "10 * n_symbols > 3 * n_words",
    "duplicate_lines": "n_lines >= 5 and 10 * n_dup_lines > 5 * n_lines",
    "stuttering": "10 * n_stutters > 2 * n_words",
    "word_length": "word_chars > 20 * n_words",
}


@dataclass(frozen=True)
class Policy:
    """A versioned choice of rules."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        names = list(RULES)
        return sum(1 << names.index(rule) for rule in self.rules)


BASE = Policy("base", ("few_words", "repeated_words"))
STANDARD = Policy("standard-1", tuple(RULES))


def _hashed_windows(words: Column) -> Column:
    """A hash of every window of words, with the window's place in its low bits, sorted."""
    places = F.when(F.size(words) >= WINDOW, F.sequence(F.lit(0), F.size(words) - WINDOW))
    return F.array_sort(F.transform(
        F.coalesce(places, F.array().cast("array<int>")),
        lambda i: F.xxhash64(F.slice(words, i + 1, WINDOW)).bitwiseAND(F.lit(~PLACE)).bitwiseOR(i.cast("long")),
    ))


def _with_equal_neighbour(entries: Column, key: Callable[[Column], Column]) -> Column:
    """Entries of a sorted array whose key equals that of the entry before or after."""
    return F.filter(entries, lambda x, i: (
        F.coalesce(key(F.get(entries, i - 1)) == key(x), F.lit(False))
        | F.coalesce(key(F.get(entries, i + 1)) == key(x), F.lit(False))
    ))


def with_measurements(docs: DataFrame) -> DataFrame:
    """Adds the measurements that the rules read; a null text has none of anything.

    Words are runs of characters other than space and the control characters from tab to
    carriage return. Repeated words lie in a window found twice or more: equal hashes are
    looked up first, and only windows with an equal hash are compared word by word. Columns that have a measurement's name are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    kept = [c for c in docs.columns if c not in MEASUREMENTS]
    words, lines, hashed, alike, repeated = (F.col(f"_{c}") for c in ("words", "lines", "hashed", "alike", "repeated"))
    return (
        docs.select(*kept)
        .withColumn("_words", F.filter(F.split(text, NOT_WORDS), lambda w: w != ""))
        .withColumn("_lines", F.filter(F.split(text, "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]")))
        .withColumn("_hashed", _hashed_windows(words))
        .withColumn("_alike", _with_equal_neighbour(hashed, lambda x: x.bitwiseAND(F.lit(~PLACE))))
        .withColumn("_alike", F.array_sort(F.transform(alike, lambda x: F.struct(
            F.slice(words, x.bitwiseAND(F.lit(PLACE)).cast("int") + 1, WINDOW).alias("window"),
            x.bitwiseAND(F.lit(PLACE)).cast("int").alias("place"),
        ))))
        .withColumn("_repeated", F.array_sort(F.transform(_with_equal_neighbour(alike, lambda x: x["window"]), lambda x: x["place"])))
        .select(
            *kept,
            F.size(words).cast("long").alias("n_words"),
            F.length(F.regexp_replace(text, NOT_WORDS, "")).cast("long").alias("word_chars"),
            (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
            F.size(lines).cast("long").alias("n_lines"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            # Each repeated window covers the words up to the next one's start.
            F.aggregate(
                F.transform(repeated, lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(repeated, i + 1) - p, F.lit(WINDOW)))),
                F.lit(0), lambda total, n: total + n,
            ).cast("long").alias("n_repeat_words"),
            F.size(F.filter(words, lambda w, i: F.coalesce(F.get(words, i - 1) == w, F.lit(False)))).cast("long").alias("n_stutters"),
        )
    )


def rule_ledger(docs: DataFrame) -> DataFrame:
    """Adds all measurements and ``failed_rules``, one bit per rule in the order of ``RULES``."""
    bits = [F.when(F.expr(failed), F.lit(1 << bit)).otherwise(F.lit(0)) for bit, failed in enumerate(RULES.values())]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return with_measurements(docs.drop("failed_rules")).withColumn("failed_rules", failed)


def passes(policy: Policy, failed_rules: str = "failed_rules") -> Column:
    """Whether a ledger row breaks none of the policy's rules."""
    return F.col(failed_rules).bitwiseAND(F.lit(policy.mask)) == 0


def ablations(ledger: DataFrame, policy: Policy) -> DataFrame:
    """What each rule of a policy does: documents failing it, and kept if it alone were dropped.

    One pass over the ledger's bits; an empty ledger gives zeros.
    """
    failed = F.col("failed_rules").bitwiseAND(F.lit(policy.mask))
    names = list(RULES)
    counts = [
        F.struct(
            F.lit(policy.version).alias("policy"), F.lit(rule).alias("rule"),
            F.count_if(failed.bitwiseAND(F.lit(1 << names.index(rule))) != 0).alias("n_failed"),
            F.count_if(failed == 1 << names.index(rule)).alias("n_failed_alone"),
        )
        for rule in policy.rules
    ]
    return ledger.agg(F.array(*counts).alias("rules")).select(F.inline("rules"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements, failure bits and the standing policy's verdict for every document."""
    ledger = rule_ledger(corpus_table(spark, data_dir, "documents").select("doc_id", "text"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes(BASE)).alias("base_failed"), passes(STANDARD).alias("kept"), "failed_rules", "n_lines", "n_stutters",
    )
