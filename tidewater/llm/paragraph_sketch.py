"""Fingerprints that tell which paragraphs two versions of a text do not share.

A fingerprint is an invertible Bloom lookup table: every paragraph's digest is added to
three cells. Subtracting two tables cancels what both texts hold; cells left with a single
digest give it away, and taking it out of its other cells frees the next, until all
differing paragraphs are known. If too many differ for the tables, larger ones are made of
the same digests until the difference is known.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Paragraphs end at line ends and after sentences.
PARAGRAPH_END = r"\n|(?<=[.!?])\s+"
#: The square root of the number of cells in each third of a table.
WIDTH = 4
#: Digests of two texts beyond which their own tables are not tried; they peel up to about 36 that differ.
MOST_DIGESTS = 72
#: How often a table may be made four times as large; Spark's arrays hold no larger one.
RETRIES = 12
#: Rounds of peeling; a table that is not too full needs far fewer.
ROUNDS = 10
EMPTY = "named_struct('n', 0, 'key', 0L, 'check', 0L)"


def digests(text: Column) -> Column:
    """Distinct 64-bit digests of the text's paragraphs; a null text has none."""
    paragraphs = F.filter(F.split(F.coalesce(text, F.lit("")), PARAGRAPH_END), lambda p: F.trim(p) != "")
    return F.array_distinct(F.transform(paragraphs, lambda p: F.xxhash64(p)))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _filled(entries: Column, width: Column) -> Column:
    """The lookup table of entries with a digest ``key`` each, counted ``n`` times.

    Every cell gathers its own entries, as changing one cell of an array copies the array.
    Entries are parted by rows of ``width`` cells first, then by the cells of their row.
    """
    def add(cell: Column, entry: Column) -> Column:
        return F.struct(
            (cell["n"] + entry["n"]).alias("n"), cell["key"].bitwiseXOR(entry["key"]).alias("key"),
            cell["check"].bitwiseXOR(F.xxhash64(entry["key"])).alias("check"),
        )

    def third(number: int) -> Column:
        # A digest's cell is told by some of its bits.
        def placed(entry: Column) -> Column:
            bits = F.shiftright(entry["key"], 20 * number)
            return F.struct(
                entry["n"].alias("n"), entry["key"].alias("key"), bits.bitwiseAND(width * width - 1).alias("cell"),
                bits.bitwiseAND(width * width - width).alias("row"),
            )

        def cells(entries: Column, row: Column) -> Column:
            return F.transform(F.sequence(row, row + width - 1), lambda cell: F.aggregate(
                F.filter(entries, lambda e: e["cell"] == cell), F.expr(EMPTY), add
            ))

        rows = F.sequence(F.lit(0).cast("long"), width * width - 1, width)
        return _with(F.transform(entries, placed), lambda found: F.flatten(F.transform(
            rows, lambda row: _with(F.filter(found, lambda e: e["row"] == row), lambda own: cells(own, row))
        )))

    return F.concat(*map(third, range(3)))


def table(keys: Column, width: Column | None = None) -> Column:
    """The lookup table of an array of distinct digests; ``width`` is a power of two."""
    width = F.lit(WIDTH).cast("long") if width is None else width
    return _filled(F.transform(keys, lambda key: F.struct(F.lit(1).alias("n"), key.alias("key"))), width)


def subtract(left: Column, right: Column) -> Column:
    """The table of what only one side holds: count 1 for the left side, -1 for the right."""
    return F.zip_with(left, right, lambda a, b: F.struct(
        (a["n"] - b["n"]).alias("n"), a["key"].bitwiseXOR(b["key"]).alias("key"), a["check"].bitwiseXOR(b["check"]).alias("check")
    ))


def peel(cells: Column, width: Column | None = None) -> Column:
    """Recovers the digests in a subtracted table with their sides, or null if it is too full.

    Every round takes out all digests that are alone in a cell.
    """
    width = F.lit(WIDTH).cast("long") if width is None else width

    def alone(cells: Column) -> Column:
        single = F.filter(cells, lambda c: (F.abs(c["n"]) == 1) & (F.xxhash64(c["key"]) == c["check"]))

        def side(found: Column, n: int) -> Column:
            # Spark tells equal numbers apart by hashing, but compares every two structs.
            keys = F.array_distinct(F.transform(F.filter(found, lambda c: c["n"] == n), lambda c: c["key"]))
            return F.transform(keys, lambda key: F.struct(F.lit(n).alias("n"), key.alias("key")))

        return _with(single, lambda found: F.concat(side(found, 1), side(found, -1)))

    def state(cells: Column, found: Column) -> Column:
        return _with(cells, lambda c: F.struct(c.alias("cells"), found.alias("found"), alone(c).alias("next")))

    def take_out(done: Column, _: Column) -> Column:
        left = subtract(done["cells"], _filled(done["next"], width))
        return F.when(F.size(done["next"]) == 0, done).otherwise(state(left, F.concat(done["found"], done["next"])))

    none = F.filter(F.array(F.expr("named_struct('n', 0, 'key', 0L)")), lambda _: F.lit(False))
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(ROUNDS)), state(cells, none), take_out,
        lambda done: F.when(F.forall(done["cells"], lambda c: (c["n"] == 0) & (c["key"] == 0)), done["found"]),
    )


def sketch(keys: Column) -> Column:
    """The fingerprint of a text's digests: the digests themselves and their lookup table."""
    return _with(keys, lambda found: F.struct(found.alias("keys"), table(found).alias("cells")))


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text; see :func:`sketch`."""
    return sketch(digests(text))


def fingerprint_text(sketch: Column) -> Column:
    """The fingerprint as text: the number of paragraphs, then the filled cells of the table."""
    cells = F.filter(F.transform(sketch["cells"], lambda c, i: F.when(
        c["n"] != 0, F.concat_ws(".", F.hex(i), F.hex(c["n"]), F.hex(c["key"]), F.hex(c["check"]))
    )), lambda c: c.isNotNull())
    return F.concat_ws(";", F.size(sketch["keys"]).cast("string"), F.array_join(cells, ","))


def difference(left: Column, right: Column, use: Callable[[Column], Column] | None = None) -> Column:
    """The digests that only one of two fingerprints holds: ``n`` is 1 for the left side, -1 for the right.

    If the fingerprints' own tables are too full, one table of all digests is made, with cells
    enough for them even if none is shared; should it not peel, it is made four times as large.
    ``use`` is applied to the result.
    """
    def signed(keys: Column, n: int) -> Column:
        return F.transform(keys, lambda key: F.struct(F.lit(n).alias("n"), key.alias("key")))

    def retried(known: Column, width: Column) -> Column:
        both = F.concat(signed(left["keys"], 1), signed(right["keys"], -1))
        return F.coalesce(known, peel(_filled(both, width), width))

    digests = F.size(left["keys"]) + F.size(right["keys"])
    widths = F.filter(F.array(*(F.lit(WIDTH * 2**number).cast("long") for number in range(1, RETRIES + 1))),
                      lambda width: 2 * width * width >= digests)
    own = F.when(digests <= MOST_DIGESTS, peel(subtract(left["cells"], right["cells"])))
    return F.aggregate(widths, own, retried, use)


def likeness(left: Column, right: Column) -> Column:
    """Share of paragraphs that two fingerprints have in common, from 0 to 1.

    Two texts without paragraphs are alike; a text and none are not.
    """
    total = F.size(left["keys"]) + F.size(right["keys"])
    shared = difference(left, right, lambda found: (total - F.array_size(found)) / (total + F.array_size(found)))
    return F.when(total == 0, F.lit(1.0)).otherwise(shared).cast("double")


def changed_paragraphs(versions: DataFrame, old: str, new: str) -> DataFrame:
    """Adds ``removed`` and ``added``: digests of the paragraphs that only one version holds.

    Null texts have no paragraphs.
    """
    def side(found: Column, n: int) -> Column:
        return F.transform(F.filter(found, lambda x: x["n"] == n), lambda x: x["key"])

    sides = versions.drop("removed", "added").withColumns({"_old": fingerprint(F.col(old)), "_new": fingerprint(F.col(new))})
    found = sides.withColumn("_found", difference(F.col("_old"), F.col("_new")))
    return found.withColumns({"removed": side(F.col("_found"), 1), "added": side(F.col("_found"), -1)}).drop("_old", "_new", "_found")
