"""Data quality: profiles, column checks, gates and freshness rules.

Checks return the offending rows or values, so an empty result passes. The report
runs many checks and turns each into one row of (table, check, column, failures,
status); checks on the same table share a single scan: every not-NULL and accepted-
values check of a table is one aggregate, and each uniqueness check one grouped count.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A gate routes to processing or to the failure branch.
ROUTE_PROCESS = "process_data"
ROUTE_FAILURE = "handle_failure"

FRESHNESS_WARN_HOURS = 24
FRESHNESS_ERROR_HOURS = 48


def row_count(df: DataFrame) -> DataFrame:
    """One row: ``row_count``, the number of rows."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def null_range_profile(df: DataFrame, null_columns: Sequence[str] = ("passenger_count", "total_amount"),
                       range_column: str = "total_amount") -> DataFrame:
    """One row: NULL count of each column and min and max of the range column."""
    return df.agg(
        *[F.count_if(F.col(c).isNull()).alias(f"{c}_nulls") for c in null_columns],
        F.min(range_column).alias(f"min_{range_column}"),
        F.max(range_column).alias(f"max_{range_column}"),
    )


def completeness_profile(df: DataFrame, columns: Sequence[str] = ("pickup_at", "total_amount", "passenger_count")) -> DataFrame:
    """One row: total_rows and the non-NULL count of each column (zeros for an empty input)."""
    return df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        *[F.count(F.col(c)).alias(f"{c}_not_null") for c in columns],
    )


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values occurring more than once, with their count as ``occurrences``."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") > 1)
    )


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows with a NULL in the column."""
    return df.filter(F.col(column).isNull())


def check_accepted_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Distinct non-NULL values outside the accepted list (compared exactly), with counts."""
    return (
        df.filter(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


def row_count_gate(df: DataFrame, min_rows: int = 10_000) -> DataFrame:
    """One row: row_count, min_rows and passed = row_count >= min_rows."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        "row_count", F.lit(min_rows).cast("bigint").alias("min_rows"),
        (F.col("row_count") >= min_rows).alias("passed"),
    )


def null_rate_gate(df: DataFrame, column: str = "amount", threshold_pct: float = 35,
                   process_when: str = "at_least") -> DataFrame:
    """One row: total_rows, null_rows, null_pct and the route the gate picks.

    With ``process_when='at_least'`` (the default) the process route is taken when the
    NULL share is at least the threshold, so a mostly complete column goes to the
    failure route; ``'below'`` takes the process route when the share is below it.
    An empty input always takes the failure route.
    """
    prof = df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col(column).isNull()).alias("null_rows"),
    ).withColumn("null_pct", F.try_divide(F.col("null_rows") * 100.0, F.col("total_rows")).cast("double"))
    if process_when == "at_least":
        go = F.col("null_pct") >= threshold_pct
    elif process_when == "below":
        go = F.col("null_pct") < threshold_pct
    else:
        raise ValueError("process_when must be 'at_least' or 'below'")
    route = F.when(F.coalesce(go, F.lit(False)), F.lit(ROUTE_PROCESS)).otherwise(F.lit(ROUTE_FAILURE))
    return prof.withColumn("route", route)


def gated_clean(df: DataFrame, column: str = "amount", threshold_pct: float = 35,
                process_when: str = "at_least") -> tuple[DataFrame, DataFrame]:
    """Returns (verdict, cleaned): cleaned holds the non-NULL rows on the process route, none otherwise.

    The verdict is one row; the cleaning filter reads it as a scalar subquery, so
    the decision is made before any row is kept and nothing is collected.
    """
    verdict = null_rate_gate(df, column, threshold_pct, process_when)
    go = verdict.select((F.col("route") == ROUTE_PROCESS).alias("_go")).scalar()
    cleaned = df.filter(go & F.col(column).isNotNull())
    return verdict, cleaned


def source_freshness(loaded_at: DataFrame, source_name: str, as_of: dt.datetime,
                     warn_hours: int = FRESHNESS_WARN_HOURS, error_hours: int = FRESHNESS_ERROR_HOURS) -> DataFrame:
    """One row: source_name, max_loaded_at, age_seconds and status ('pass', 'warn', 'error').

    ``loaded_at`` holds one ``timestamp`` column named ``loaded_at``. Age above
    ``error_hours`` is an error, above ``warn_hours`` a warning; no load time at all
    is an error.
    """
    as_of_col = F.lit(as_of).cast("timestamp")
    newest = loaded_at.agg(F.max("loaded_at").alias("max_loaded_at"))
    aged = newest.withColumn("_age_us", F.unix_micros(as_of_col) - F.unix_micros(F.col("max_loaded_at")))
    status = (
        F.when(F.col("max_loaded_at").isNull(), F.lit("error"))
        .when(F.col("_age_us") > error_hours * 3600 * 1_000_000, F.lit("error"))
        .when(F.col("_age_us") > warn_hours * 3600 * 1_000_000, F.lit("warn"))
        .otherwise(F.lit("pass"))
    )
    return aged.select(
        F.lit(source_name).alias("source_name"),
        "max_loaded_at",
        F.expr("_age_us div 1000000").cast("bigint").alias("age_seconds"),
        status.alias("status"),
    )


def midnight_utc(day: Column) -> Column:
    """The instant at which a date begins in UTC, whatever the session's time zone is."""
    return F.make_timestamp(F.year(day), F.month(day), F.dayofmonth(day), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))


def stale_periods(loaded_on: DataFrame, warn_hours: int = FRESHNESS_WARN_HOURS, error_hours: int = FRESHNESS_ERROR_HOURS) -> DataFrame:
    """Past periods in which a source was older than the freshness rule allows.

    ``loaded_on`` holds one date column of that name; each date is a load at midnight UTC. A
    period runs from one load to the next. Days are ordered year by year, and the last one of
    a year takes its successor from a table of the years' first days, so no task orders all
    of them.
    """
    days = loaded_on.where("loaded_on is not null").distinct().withColumn("year", F.year("loaded_on"))
    years = days.groupBy("year").agg(F.min("loaded_on").alias("first_day"))
    later = years.select("year", F.lead("first_day").over(Window.orderBy("year")).alias("next_first"))
    within = Window.partitionBy("year").orderBy("loaded_on")
    following = days.withColumn("next_in_year", F.lead("loaded_on").over(within)).join(F.broadcast(later), "year")
    spans = following.select("loaded_on", F.coalesce("next_in_year", "next_first").alias("next_on")).withColumn(
        "age_hours", F.date_diff("next_on", "loaded_on").cast("bigint") * 24).where(F.col("age_hours") > warn_hours)
    start, failed = midnight_utc(F.col("loaded_on")), F.col("age_hours") > error_hours
    return spans.select(
        start.alias("last_loaded_at"), midnight_utc(F.col("next_on")).alias("next_loaded_at"), "age_hours",
        (start + F.expr(f"interval {warn_hours} hours")).alias("warn_from"),
        F.when(failed, start + F.expr(f"interval {error_hours} hours")).alias("error_from"),
        F.when(failed, F.lit("error")).otherwise(F.lit("warn")).alias("status"),
    )


# Average speed above which a trip's distance and times cannot both be right.
MAX_PLAUSIBLE_MPH = 100


def trip_speed_outliers(trips: DataFrame, max_mph: float = MAX_PLAUSIBLE_MPH) -> DataFrame:
    """Trips whose distance and times disagree: no positive duration, or faster than ``max_mph``.

    Duration is dropoff minus pickup in seconds (wall clock); trips without a dropoff
    time are left to the not-NULL checks. ``mph`` is NULL when the duration is not
    positive.
    """
    from tidewater.functions.trips import epoch_micros_ntz

    seconds = (epoch_micros_ntz("dropoff_at") - epoch_micros_ntz("pickup_at")) / 1_000_000
    timed = trips.filter(F.col("dropoff_at").isNotNull()).withColumn("_secs", seconds)
    mph = F.when(F.col("_secs") > 0, F.col("trip_distance") / (F.col("_secs") / 3600))
    flagged = timed.withColumn("mph", mph).withColumn(
        "reason",
        F.when(F.col("_secs") <= 0, F.lit("no_duration")).when(F.col("mph") > max_mph, F.lit("too_fast")),
    )
    return flagged.filter(F.col("reason").isNotNull()).select(
        "pickup_at", "dropoff_at", "trip_distance", "total_amount",
        F.col("_secs").cast("double").alias("duration_seconds"), "mph", "reason",
    )


@dataclass
class TableChecks:
    """The checks declared on one table."""

    table_name: str
    unique: list[str] = field(default_factory=list)
    not_null: list[str] = field(default_factory=list)
    accepted_values: dict[str, list] = field(default_factory=dict)


def _status(failures: Column) -> Column:
    return F.when(failures == 0, F.lit("pass")).otherwise(F.lit("fail"))


def run_checks(df: DataFrame, checks: TableChecks) -> DataFrame:
    """Runs a table's declared checks; one row per check.

    failures: for unique, distinct non-NULL values occurring more than once; for
    not_null, NULL rows; for accepted_values, distinct non-NULL values outside the list.
    """
    parts: list[DataFrame] = []
    aggs = []
    for c in checks.not_null:
        aggs.append(F.struct(F.lit("not_null").alias("check_name"), F.lit(c).alias("column_name"),
                             F.count_if(F.col(c).isNull()).alias("failures")))
    for c, values in checks.accepted_values.items():
        outside = F.when(F.col(c).isNotNull() & ~F.col(c).isin(list(values)), F.col(c))
        aggs.append(F.struct(F.lit("accepted_values").alias("check_name"), F.lit(c).alias("column_name"),
                             F.count_distinct(outside).alias("failures")))
    if aggs:
        one = df.agg(F.array(*aggs).alias("_results")).select(F.explode("_results").alias("_c"))
        parts.append(one.select("_c.check_name", "_c.column_name", F.col("_c.failures").cast("bigint").alias("failures")))
    for c in checks.unique:
        dup = check_unique(df, c).agg(F.count(F.lit(1)).alias("failures"))
        parts.append(dup.select(F.lit("unique").alias("check_name"), F.lit(c).alias("column_name"),
                                F.col("failures").cast("bigint").alias("failures")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(F.lit(checks.table_name).alias("table_name"), "check_name", "column_name", "failures",
                      _status(F.col("failures")).alias("status"))


def quality_report(tables: Sequence[tuple[DataFrame, TableChecks]]) -> DataFrame:
    """Runs every table's checks and stacks the results."""
    out = None
    for df, checks in tables:
        part = run_checks(df, checks)
        out = part if out is None else out.unionByName(part)
    return out
