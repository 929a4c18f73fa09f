"""Secrets in texts: known forms first, then strings too random to be words.

Assignments to password-like names, cloud access keys and long hexadecimal runs are found
by their form. Other strings of mixed letters and digits are weighed: how much likelier are
their characters as random ones of their encoding than as ordinary text, by the character
pairs counted over the corpus? An ordinary string is that much likelier by chance with a
chance of one in that much at most. Chi-squared, runs and serial correlation then say
together whether the characters are as even and unordered as random ones. So many strings
are weighed that some look random by chance; so the share of false findings is controlled
per encoding and length class over the whole corpus.
"""

from __future__ import annotations

from functools import reduce
from math import log2

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.tables import corpus_table, stored

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
LEAST_VALUE = 12
LEAST_RANDOM = 20
#: A string of so many or more characters of an encoding, with letters and digits.
MIXED = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{20,}={0,2}"
KINDS = ("assign", "access", "hex", "random")

#: Alphabets of encodings.
ENCODINGS = {
    "^[0-9a-fA-F]+$": "0123456789abcdef",
    "^[A-Z2-7]+=*$": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "^[0-9a-z]+$": "0123456789abcdefghijklmnopqrstuvwxyz",
    "": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
}
#: Characters whose pairs are counted, without regard to case.
PLAIN = "0123456789abcdefghijklmnopqrstuvwxyz"
#: Before any pair is counted: the chances that a digit follows a letter and a letter a digit, and how many pairs that weighs.
DIGIT_NEXT, LETTER_NEXT, PRIOR_PAIRS = 0.02, 0.1, 50
#: Share of false findings that is accepted, and how far a string may stray from random ones: a sum of three squares.
FALSE_SHARE = 0.01
STRAY_LIMIT = 20


def pair_counts(docs: DataFrame) -> dict[str, int]:
    """How often each pair of letters and digits occurs in the words of the corpus.

    Words are counted first, so that pairs are taken from different words only. Those as
    long as a random string are left out, as they may be one. At most 36 * 36 counts reach
    Spark's driver.
    """
    words = docs.select(F.explode(F.split(F.lower("text"), "[^a-z0-9]+")).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    pairs = F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda at: F.substring("word", at, F.lit(2)))
    rows = words.where(F.length("word").between(2, LEAST_RANDOM - 1)).select("n", F.explode(pairs).alias("pair"))
    return {row["pair"]: row["n"] for row in rows.groupBy("pair").agg(F.sum("n").alias("n")).collect()}


def pair_weights(counts: dict[str, int], alphabet: str) -> list[float]:
    """For each pair, by how many bits its second character is likelier as a random one than in text.

    The first row and column stand for all other characters, which weigh nothing.
    """
    folded = alphabet.lower()
    weights = [0.0] * (len(PLAIN) + 1)
    for first in PLAIN:
        total = sum(counts.get(first + second, 0) for second in PLAIN)
        weights.append(0.0)
        for second in PLAIN:
            digit = (1 - LETTER_NEXT) if first.isdigit() else DIGIT_NEXT
            prior = digit / 10 if second.isdigit() else (1 - digit) / 26
            chance = (counts.get(first + second, 0) + PRIOR_PAIRS * prior) / (total + PRIOR_PAIRS)
            weights.append(log2(max(folded.count(second), 0.5) / len(folded) / chance))
    return weights


def matches(text: Column, pattern: str, kind: int, value_group: int = 0) -> Column:
    """Kind, start, end and value of every match, in code points."""
    between = F.transform(F.split(text, pattern, -1), lambda x: F.length(x))
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(value_group))
    entry = F.struct(F.lit(0).alias("start"), F.lit(kind).alias("kind"), F.lit(0).alias("end"), F.lit("").alias("value"))
    none = F.filter(F.array(entry), lambda x: F.lit(False))
    found = F.aggregate(
        F.arrays_zip(F.slice(between, 1, F.size(whole)).alias("gap"), whole.alias("whole"), value.alias("value")),
        F.struct(F.lit(0).alias("at"), none.alias("found")),
        lambda done, x: F.struct(
            (done["at"] + x["gap"] + F.length(x["whole"])).alias("at"),
            F.concat(done["found"], F.array(F.struct(
                (done["at"] + x["gap"]).alias("start"), F.lit(kind).alias("kind"),
                (done["at"] + x["gap"] + F.length(x["whole"])).alias("end"), x["value"].alias("value"),
            ))).alias("found"),
        ),
        lambda done: done["found"],
    )
    return F.when(text.rlike(pattern), found).otherwise(none)


def randomness(value: Column, counts: dict[str, int]) -> Column:
    """Encoding, length class and test results of a string.

    ``bits`` says how much likelier the string is as a random one than as text; ``stray``
    how far the use and the order of its characters are from random ones.
    """
    def battery(alphabet: str, number: int) -> Column:
        size = len(alphabet)
        plain = F.translate(F.lower(value) if size == 16 else value, "_-=", "/+")
        characters = F.filter(F.split(plain, ""), lambda c: c != "")
        n = F.length(plain)
        squares = F.aggregate(
            F.array_distinct(characters), F.lit(0.0),
            lambda total, c: total + F.pow(n - F.length(F.replace(plain, c, F.lit(""))), F.lit(2)),
        )
        chi = squares * size / n - n
        uneven = F.greatest((chi - (size - 1)) / (2 * (size - 1)) ** 0.5, F.lit(0.0))
        weights = F.split(F.lit(",".join(f"{w:.3f}" for w in pair_weights(counts, alphabet))), ",").cast("array<double>")
        codes = F.transform(characters, lambda c: F.instr(F.lit(PLAIN), F.lower(c)))
        bits = F.aggregate(
            F.zip_with(F.slice(codes, 1, n - 1), F.slice(codes, 2, n - 1), lambda a, b: F.get(weights, a * (len(PLAIN) + 1) + b)),
            F.lit(0.0), lambda total, x: total + x,
        )
        places = F.transform(characters, lambda c: F.instr(F.lit(alphabet), c).cast("double"))
        upper = F.transform(places, lambda p: (p > size / 2).cast("double"))
        changes = F.aggregate(
            F.zip_with(F.slice(upper, 1, n - 1), F.slice(upper, 2, n - 1), lambda a, b: F.abs(a - b)),
            F.lit(0.0), lambda total, x: total + x,
        )
        # Half the alphabet lies above the middle: each step changes sides with chance one half.
        runs = (2 * changes - (n - 1)) / F.sqrt(n - 1)
        middle, spread = (size + 1) / 2, (size**2 - 1) / 12
        serial = F.aggregate(
            F.zip_with(F.slice(places, 1, n - 1), F.slice(places, 2, n - 1), lambda a, b: (a - middle) * (b - middle)),
            F.lit(0.0), lambda total, x: total + x,
        ) / (spread * F.sqrt(n - 1))
        return F.struct(
            (F.lit(100 * number) + F.floor(F.log2(n.cast("double")))).cast("int").alias("length_class"),
            bits.alias("bits"), (uneven * uneven + runs * runs + serial * serial).alias("stray"),
        )

    results = [(pattern, battery(alphabet, number)) for number, (pattern, alphabet) in enumerate(ENCODINGS.items())]
    chosen = results[-1][1]
    for pattern, result in results[-2::-1]:
        chosen = F.when(value.rlike(pattern), result).otherwise(chosen)
    return chosen


def _surprise(bits: Column) -> Column:
    """Ten times the negative decimal logarithm of the chance of such a text, from 0 to 300.

    Text is likelier as random characters by a factor with a chance of one in that factor
    at most, as the factor's mean over all texts is 1.
    """
    return F.greatest(F.least(F.floor(10 / log2(10) * bits), F.lit(300)), F.lit(0)).cast("int")


def least_surprise(found: DataFrame) -> dict[int, int]:
    """For each length class, the surprise from which on findings count.

    Benjamini-Hochberg over counts per surprise: the expected number of ordinary strings
    beyond the limit must stay under the accepted share of what lies beyond it. Only the
    few length classes reach Spark's driver.
    """
    tested = found.select(F.inline("candidates")).groupBy("length_class", "surprise").agg(F.count("*").alias("n"))
    beyond = Window.partitionBy("length_class").orderBy(F.desc("surprise"))
    total = Window.partitionBy("length_class")
    chance = F.pow(F.lit(10.0), -F.col("surprise") / 10)
    enough = F.sum("n").over(total) * chance <= FALSE_SHARE * F.sum("n").over(beyond)
    rows = tested.withColumn("enough", enough).where("enough").groupBy("length_class").agg(F.min("surprise").alias("least"))
    return {row["length_class"]: row["least"] for row in rows.collect()}


def scan_secrets(docs: DataFrame, keep_text: bool = True) -> DataFrame:
    """Adds ``secrets``: start, kind, end of all findings, ordered by start and kind.

    Positions are code points, ends exclusive. Kinds are places in ``KINDS``. Findings by
    form never depend on the tests; random strings that touch one of them are left out.
    Null and empty texts have no secrets. The result is stored once; ``keep_text=False``
    leaves the texts out of it.
    """
    text, counts = F.coalesce("text", F.lit("")), pair_counts(docs)
    base = F.concat(
        F.filter(matches(text, ASSIGN, 0, 1), lambda x: F.length(x["value"]) >= LEAST_VALUE),
        matches(text, ACCESS, 1), matches(text, HEX, 2),
    )
    scanned = (
        docs.drop("secrets", "candidates")
        .withColumn("secrets", F.transform(base, lambda x: F.struct(x["start"], x["kind"], x["end"])))
        .withColumn("candidates", F.filter(matches(text, MIXED, 3), lambda x: ~F.exists(
            F.col("secrets"), lambda s: (s["start"] < x["end"]) & (x["start"] < s["end"])
        )))
        .withColumn("candidates", F.transform("candidates", lambda x: F.struct(x["start"], x["kind"], x["end"], randomness(x["value"], counts).alias("test"))))
        .withColumn("candidates", F.transform("candidates", lambda x: F.struct(
            x["start"], x["kind"], x["end"], x["test"]["length_class"].alias("length_class"),
            _surprise(x["test"]["bits"]).alias("surprise"),
            (x["test"]["stray"] <= STRAY_LIMIT).alias("unordered"),
        )))
    )
    found = stored(scanned if keep_text else scanned.drop("text"), "secrets")
    limits = least_surprise(found)

    def enough(x: Column) -> Column:
        passed = [(x["length_class"] == k) & (x["surprise"] >= least) for k, least in limits.items()]
        return reduce(Column.__or__, passed, F.lit(False))

    random = F.transform(
        F.filter("candidates", lambda x: x["unordered"] & enough(x)), lambda x: F.struct(x["start"], x["kind"], x["end"])
    )
    return found.withColumn("secrets", F.array_sort(F.concat("secrets", random))).drop("candidates")


def without_secrets(scanned: DataFrame, mask: str = "[secret]") -> DataFrame:
    """Replaces the secrets in ``text`` by ``mask`` and drops the findings."""
    text = F.col("text")
    cut = F.aggregate(
        "secrets", F.struct(F.lit(0).alias("at"), F.lit("").alias("text")),
        lambda done, x: F.struct(
            F.greatest(done["at"], x["end"]).alias("at"),
            F.when(x["start"] < done["at"], done["text"]).otherwise(
                F.concat(done["text"], F.substring(text, done["at"] + 1, x["start"] - done["at"]), F.lit(mask))
            ).alias("text"),
        ),
        lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text))),
    )
    return scanned.withColumn("text", F.when(F.size("secrets") > 0, cut).otherwise(text)).drop("secrets")


def spans_text(secrets: Column) -> Column:
    """``kind:start:end`` of each finding, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(secrets, lambda x: F.concat_ws(
        ":", F.get(names, x["kind"]), x["start"].cast("string"), x["end"].cast("string")
    )), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    found = scan_secrets(corpus_table(spark, data_dir, "documents").select("doc_id", "text"), keep_text=False)
    kinds = F.transform("secrets", lambda x: x["kind"])
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{name}") for kind, name in enumerate(KINDS)
    ]
    return found.select(
        "doc_id", *counts[:3],
        F.sha2(spans_text(F.filter("secrets", lambda x: x["kind"] < 3)), 256).alias("base_sha256"),
        spans_text(F.col("secrets")).alias("spans"), counts[3],
    )
