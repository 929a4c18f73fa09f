"""Column builders for the customer marts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Segment limits on a buyer's total paid: at least HIGH is high value, at least MEDIUM medium.
SEGMENT_HIGH = 50
SEGMENT_MEDIUM = 20

# Order statuses a shop order may carry.
ORDER_STATUSES = ["completed", "shipped", "returned", "return_pending", "placed"]
# Buyer segments.
SEGMENTS = ["high_value", "medium_value", "low_value"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def value_segment(total: Column | str = "total_amount", high: int = SEGMENT_HIGH,
                  medium: int = SEGMENT_MEDIUM) -> Column:
    """'high_value' at or above ``high``, 'medium_value' at or above ``medium``, else (NULL too) 'low_value'."""
    t = _col(total)
    return (
        F.when(t >= high, F.lit("high_value"))
        .when(t >= medium, F.lit("medium_value"))
        .otherwise(F.lit("low_value"))
    )


def payment_status(total: Column | str = "total_amount") -> Column:
    """'completed' when the buyer's payments sum above zero, else (NULL too) 'returned'."""
    return F.when(_col(total) > 0, F.lit("completed")).otherwise(F.lit("returned"))


# Leading or trailing white space, Unicode-aware (no-break and other wide spaces too).
SURROUNDING_SPACE = r"(?U)^\s+|\s+$"


def clean_text(c: Column | str) -> Column:
    """Trims surrounding white space (any Unicode space) and lower-cases; NULL stays NULL."""
    return F.lower(F.regexp_replace(_col(c), SURROUNDING_SPACE, ""))
