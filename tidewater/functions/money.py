"""Rounding and exact sums for money columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_away(x: Column | str, places: int = 2) -> Column:
    """Rounds the binary double half away from zero: 1.005 gives 1.0, -0.125 gives -0.13.

    Scales by a power of ten and rounds to a whole number, which is how the report
    tables round; ``F.round`` would instead round the shortest decimal form.
    """
    scale = 10 ** places
    return F.round(_col(x) * scale) / scale


def round_decimal_form(x: Column | str, places: int = 2) -> Column:
    """Rounds half up on the value's shortest decimal form: 1.005 gives 1.01."""
    return F.round(_col(x), places)


def exact_sum(x: Column | str, precision: int = 18, scale: int = 6) -> Column:
    """Sum of a bounded money column computed in decimal, so it does not depend on row order.

    For columns whose values fit ``decimal(precision, scale)``; the result is a double.
    """
    return F.sum(_col(x).cast(f"decimal({precision},{scale})")).cast("double")


def exact_avg(x: Column | str, precision: int = 18, scale: int = 6) -> Column:
    """Mean of a bounded money column from its exact decimal sum."""
    return (exact_sum(x, precision, scale) / F.count(_col(x))).cast("double")


def share_pct(part: Column | str, whole: Column | str) -> Column:
    """``part * 100 / whole`` as a double, NULL when the whole is 0 or NULL."""
    return F.try_divide(_col(part).cast("double") * 100, _col(whole).cast("double"))
