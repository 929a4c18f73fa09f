"""Trip filters and the three cleaning recipes built from them.

* ``silver_rows``   - positive values, fare below 1000, pickup date between the bounds;
                      repeated rows stay (the lakehouse silver layer).
* ``enriched_trips``- positive values only, all raw columns plus derived fields.
* ``category_trips``- positive values, then whole-row deduplication.

Every rule is one conjunct of a single ``filter``, so Catalyst merges them and pushes
them into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.money import round_decimal_form
from tidewater.functions.trips import (
    duration_minutes,
    is_rush_hour,
    pickup_hour,
    trip_category,
    trip_date,
)
from tidewater.sources.schemas import RAW_TRIP_COLUMNS

FARE_LIMIT = 1000
PICKUP_AFTER = "2000-01-01"
PICKUP_BEFORE = "2020-01-01"
HIGH_VALUE_ABOVE = 20


def positive_rule() -> Column:
    """Passengers, total amount and distance all above zero; a NULL fails."""
    return (F.col("passenger_count") > 0) & (F.col("total_amount") > 0) & (F.col("trip_distance") > 0)


def fare_rule(below: float = FARE_LIMIT) -> Column:
    """Total amount strictly below the limit."""
    return F.col("total_amount") < below


def pickup_date_rule(after: str = PICKUP_AFTER, before: str = PICKUP_BEFORE) -> Column:
    """Pickup calendar date strictly between the two dates."""
    d = trip_date("pickup_at")
    return (d > F.lit(after).cast("date")) & (d < F.lit(before).cast("date"))


# Named silver rules, in the order they are reported.
def silver_rules() -> list[tuple[str, Column]]:
    return [
        ("passengers_positive", F.col("passenger_count") > 0),
        ("amount_positive", F.col("total_amount") > 0),
        ("distance_positive", F.col("trip_distance") > 0),
        ("amount_below_1000", fare_rule()),
        ("pickup_after_2000_01_01", trip_date("pickup_at") > F.lit(PICKUP_AFTER).cast("date")),
        ("pickup_before_2020_01_01", trip_date("pickup_at") < F.lit(PICKUP_BEFORE).cast("date")),
    ]


def silver_rule() -> Column:
    """All silver rules together; a NULL in a tested column fails."""
    return positive_rule() & fare_rule() & pickup_date_rule()


def positive_trips(trips: DataFrame) -> DataFrame:
    """Keeps trips whose passenger count, total amount and distance are all above zero."""
    return trips.filter(positive_rule())


def drop_fare_outliers(trips: DataFrame, below: float = FARE_LIMIT) -> DataFrame:
    """Keeps trips whose total amount is below the limit."""
    return trips.filter(fare_rule(below))


def pickup_date_range(trips: DataFrame, after: str = PICKUP_AFTER, before: str = PICKUP_BEFORE) -> DataFrame:
    """Keeps trips whose pickup date lies strictly between the bounds."""
    return trips.filter(pickup_date_rule(after, before))


def high_value_trips(trips: DataFrame, above: float = HIGH_VALUE_ABOVE) -> DataFrame:
    """Trips costing more than ``above`` with at least one passenger."""
    return trips.filter((F.col("total_amount") > above) & (F.col("passenger_count") > 0))


def drop_null_rows(df: DataFrame, column: str = "amount") -> DataFrame:
    """Drops rows with a NULL in ``column`` (NaN is kept)."""
    return df.filter(F.col(column).isNotNull())


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Whole-row distinct over all columns; NULLs compare equal.

    Partial aggregation removes copies inside each task before the shuffle, so a
    record repeated many times costs little network.
    """
    return df.dropDuplicates()


def scale_column(df: DataFrame, column: str = "total_amount", factor: float = 2) -> DataFrame:
    """Multiplies one column by a constant, keeping its place and name."""
    return df.withColumn(column, F.col(column) * factor)


def filter_equal(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose column equals the value."""
    return df.filter(F.col(column) == F.lit(value))


def silver_rows(bronze: DataFrame) -> DataFrame:
    """Cleaned silver trips without the surrogate id.

    Columns: pickup_at, dropoff_at, passenger_count, trip_distance, total_amount,
    tip_amount, tolls_amount, trip_duration_minutes, trip_category, pickup_hour,
    rush_hour, then any lineage columns bronze carries. Repeated rows stay.
    """
    lineage = [c for c in ("_source_file", "_ingested_at") if c in bronze.columns]
    hour = pickup_hour("pickup_at")
    return bronze.filter(silver_rule()).select(
        "pickup_at", "dropoff_at", "passenger_count", "trip_distance", "total_amount",
        "tip_amount", "tolls_amount",
        duration_minutes("pickup_at", "dropoff_at").alias("trip_duration_minutes"),
        trip_category("trip_distance").alias("trip_category"),
        hour.cast("bigint").alias("pickup_hour"),
        is_rush_hour(hour).alias("rush_hour"),
        *lineage,
    )


def rejected_trips(bronze: DataFrame) -> DataFrame:
    """Rows that silver does not keep, unchanged, with ``failed_rules``: the names of all rules they break."""
    failed = F.array_compact(F.array(*[F.when(~F.coalesce(rule, F.lit(False)), F.lit(name)) for name, rule in silver_rules()]))
    return bronze.withColumn("failed_rules", failed).where(F.size("failed_rules") > 0)


def valid_trips(raw: DataFrame) -> DataFrame:
    """Raw trips passing the silver rules, with every raw column kept (repeats kept)."""
    return raw.filter(silver_rule())


def enriched_trips(raw: DataFrame) -> DataFrame:
    """Positive-value trips with amount_rounded, trip_category, pickup_hour and is_rush_hour."""
    hour = pickup_hour("pickup_at")
    return positive_trips(raw).select(
        *[c for c in raw.columns],
        round_decimal_form("total_amount", 2).alias("amount_rounded"),
        trip_category("trip_distance").alias("trip_category"),
        hour.alias("pickup_hour"),
        is_rush_hour(hour).alias("is_rush_hour"),
    )


def category_trips(raw: DataFrame) -> DataFrame:
    """Positive-value trips, deduplicated over all raw columns, with category fields."""
    kept = drop_duplicate_rows(positive_trips(raw.select(*RAW_TRIP_COLUMNS)))
    hour = pickup_hour("pickup_at")
    return kept.select(
        *RAW_TRIP_COLUMNS,
        trip_category("trip_distance").alias("trip_category"),
        hour.alias("pickup_hour"),
        is_rush_hour(hour).alias("is_rush_hour"),
    )
