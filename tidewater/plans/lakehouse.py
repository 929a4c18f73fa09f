"""The trip lakehouse: raw file -> bronze -> silver -> gold, with profile, gate and checks.

Tables are external Parquet tables under a lakehouse root in the shared folder:
``bronze.taxi_trips_raw``, ``stg_taxi_trips`` (silver) and the three gold tables
``fct_daily_revenue``, ``fct_hourly_revenue`` and ``fct_trip_summary``. Every write
replaces the table, so a rerun on the same input gives the same tables.

The job functions at the bottom take ``(spark, data_dir)``, read
``<data_dir>/taxi_trips_raw.parquet`` and return a ``DataFrame``.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.money import round_half_away, share_pct
from tidewater.operators import cleaning, numbering, quality, revenue
from tidewater.session import work_dir
from tidewater.sources.bronze import ingest_raw, with_lineage
from tidewater.sources.files import publish_table, read_table, table_path
from tidewater.sources.schemas import RAW_TRIP_COLUMNS

log = logging.getLogger(__name__)

BRONZE_TABLE = "bronze.taxi_trips_raw"
SILVER_TABLE = "stg_taxi_trips"
QUARANTINE_TABLE = "rejected_taxi_trips"
MIN_BRONZE_ROWS = 10_000
TRIP_CATEGORIES = ["short", "medium", "long"]

SILVER_COLUMNS = [
    "trip_id", "pickup_at", "dropoff_at", "passenger_count", "trip_distance", "total_amount",
    "tip_amount", "tolls_amount", "trip_duration_minutes", "trip_category", "pickup_hour",
    "rush_hour", "_source_file", "_ingested_at",
]

# Column checks declared on the silver and gold tables.
LAKEHOUSE_CHECKS = [
    quality.TableChecks(
        "stg_taxi_trips", unique=["trip_id"],
        not_null=["trip_id", "passenger_count", "total_amount", "trip_duration_minutes", "trip_category"],
        accepted_values={"trip_category": TRIP_CATEGORIES},
    ),
    quality.TableChecks("fct_hourly_revenue", unique=["pickup_hour"],
                        not_null=["pickup_hour", "total_trips", "total_revenue"]),
    quality.TableChecks("fct_trip_summary", unique=["trip_category"], not_null=["trip_category"],
                        accepted_values={"trip_category": TRIP_CATEGORIES}),
    quality.TableChecks("fct_daily_revenue", unique=["trip_date"], not_null=["trip_date"]),
]


@dataclass
class Lakehouse:
    """Locations of the lakehouse tables under one root folder."""

    root: str

    def path(self, layer: str, name: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}/{name}"

    @classmethod
    def in_session(cls, spark: SparkSession) -> "Lakehouse":
        return cls(work_dir(spark, "lakehouse"))


def silver_trips(bronze: DataFrame) -> DataFrame:
    """Silver rows with a dense ``trip_id`` 1..N, in the silver column order."""
    return numbering.dense_ids(cleaning.silver_rows(bronze), "trip_id").select(*SILVER_COLUMNS)


def build_bronze(spark: SparkSession, lake: Lakehouse, source_path: str,
                 ingested_at: dt.datetime | None = None) -> DataFrame:
    """Full-refresh bronze load; logs the loaded row count and returns the stored table."""
    bronze = ingest_raw(spark, source_path, BRONZE_TABLE, lake.path("bronze", "taxi_trips_raw"), ingested_at,
                        namespace_location=lake.path("bronze", ""))
    log.info("loaded %d rows from %s into %s", bronze.count(), source_path, BRONZE_TABLE)
    return bronze


def build_silver(lake: Lakehouse, bronze: DataFrame) -> DataFrame:
    """Writes the silver table from bronze; returns the stored table."""
    return publish_table(silver_trips(bronze), SILVER_TABLE, lake.path("silver", SILVER_TABLE))


def build_gold(lake: Lakehouse, silver: DataFrame) -> dict[str, DataFrame]:
    """Writes the three gold tables from one pass over silver; returns them as stored.

    Silver is aggregated once to the small per-(date, hour, category) rollup, which is
    cached while the three tables are rolled up from it and written.
    """
    rollup = revenue.gold_rollup(silver).persist()
    try:
        built = {
            "fct_daily_revenue": revenue.daily_from_rollup(rollup),
            "fct_hourly_revenue": revenue.hourly_from_rollup(rollup),
            "fct_trip_summary": revenue.summary_from_rollup(rollup),
        }
        return {name: publish_table(df.coalesce(1), name, lake.path("gold", name)) for name, df in built.items()}
    finally:
        rollup.unpersist()


def quality_report_of(silver: DataFrame, gold: dict[str, DataFrame]) -> DataFrame:
    """Runs the sixteen declared checks over silver and the gold tables."""
    frames = {"stg_taxi_trips": silver, **gold}
    return quality.quality_report([(frames[c.table_name], c) for c in LAKEHOUSE_CHECKS])


@dataclass
class LakehouseRun:
    """What a lakehouse run wrote: per-table row counts, the gate verdict and the check report."""

    tables: DataFrame
    passed: bool
    profile: DataFrame
    checks: DataFrame | None


def lakehouse_pipeline(spark: SparkSession, source_path: str, lake: Lakehouse,
                       ingested_at: dt.datetime | None = None, min_rows: int = MIN_BRONZE_ROWS) -> LakehouseRun:
    """Bronze, profile, gate; then silver, gold from stored silver, and the column checks.

    When the gate fails the run stops after bronze and leaves silver and gold as they
    were; only the bronze row is reported.
    """
    bronze = build_bronze(spark, lake, source_path, ingested_at)
    profile = quality.completeness_profile(bronze)
    log.info("bronze completeness: %s", profile.first().asDict())
    gate = quality.row_count_gate(bronze, min_rows).first()
    counts = [("bronze", "taxi_trips_raw", bronze)]
    if not gate["passed"]:
        log.error("bronze holds %s rows, fewer than %s: run stopped before silver", gate["row_count"], min_rows)
        return LakehouseRun(_row_counts(counts), False, profile, None)
    silver = build_silver(lake, spark.table(BRONZE_TABLE))
    gold = build_gold(lake, spark.table(SILVER_TABLE))
    counts.append(("silver", SILVER_TABLE, silver))
    counts.extend(("gold", name, df) for name, df in gold.items())
    checks = quality_report_of(silver, gold).persist()
    failed = [f"{r['table_name']}.{r['check_name']}({r['column_name']})"
              for r in checks.filter(F.col("status") == "fail").collect()]
    log.info("column checks: %d failed%s", len(failed), f": {', '.join(failed)}" if failed else "")
    return LakehouseRun(_row_counts(counts), True, profile, checks)


def _row_counts(tables: list[tuple[str, str, DataFrame]]) -> DataFrame:
    out = None
    for layer, name, df in tables:
        part = df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "row_count"
        )
        out = part if out is None else out.unionByName(part)
    return out


def rejection_summary(bronze: DataFrame) -> DataFrame:
    """Rows each silver rule rejects (NULL fails), plus 'any'; counts and shares of bronze rows."""
    rules = cleaning.silver_rules()
    fails = [(name, ~F.coalesce(rule, F.lit(False))) for name, rule in rules]
    any_fail = ~F.coalesce(cleaning.silver_rule(), F.lit(False))
    row = bronze.agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.count_if(test).alias(name) for name, test in fails],
        F.count_if(any_fail).alias("any"),
    )
    names = [name for name, _ in rules] + ["any"]
    stacked = row.select(
        "_total",
        F.explode(F.array(*[F.struct(F.lit(n).alias("rule"), F.col(n).alias("rejected_rows")) for n in names])).alias("_r"),
    )
    return stacked.select(
        "_r.rule", "_r.rejected_rows",
        round_half_away(share_pct(F.col("_r.rejected_rows"), F.col("_total"))).alias("rejected_pct"),
    )


def silver_not_null_violations(silver: DataFrame,
                               columns: tuple = ("passenger_count", "total_amount", "trip_duration_minutes",
                                                 "trip_category")) -> DataFrame:
    """One row per (silver row, declared column) whose value is NULL."""
    tests = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns])
    return silver.select(
        F.explode(F.array_compact(tests)).alias("column_name"),
        "pickup_at", "dropoff_at", "trip_distance", "total_amount",
    )


# Jobs over a data folder ------------------------------------------------------------


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "taxi_trips_raw")


def _silver_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.silver_rows(_raw(spark, data_dir))


def bronze_trip_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads the raw trip file into ``bronze.taxi_trips_raw`` and returns the stored rows."""
    return build_bronze(spark, Lakehouse.in_session(spark), table_path(data_dir, "taxi_trips_raw"))


def bronze_completeness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total rows and non-NULL counts of pickup time, total amount and passengers in bronze."""
    bronze = with_lineage(_raw(spark, data_dir), table_path(data_dir, "taxi_trips_raw"))
    return quality.completeness_profile(bronze)


def bronze_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bronze row at its place in a fixed order, so that pages of the table stay the same."""
    bronze = with_lineage(_raw(spark, data_dir), table_path(data_dir, "taxi_trips_raw"))
    order = ["pickup_at", *(c for c in RAW_TRIP_COLUMNS if c != "pickup_at")]
    return numbering.numbered_in_order(bronze, order).select("position", *bronze.columns).orderBy("position")


def bronze_row_count_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether bronze holds at least 10,000 rows."""
    return quality.row_count_gate(_raw(spark, data_dir), MIN_BRONZE_ROWS)


def silver_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the silver table from the raw trips (through bronze lineage) and returns it."""
    lake = Lakehouse.in_session(spark)
    bronze = with_lineage(_raw(spark, data_dir), table_path(data_dir, "taxi_trips_raw"))
    return build_silver(lake, bronze)


def _gold_job(spark: SparkSession, data_dir: str, name: str, build, order) -> DataFrame:
    lake = Lakehouse.in_session(spark)
    stored = publish_table(build(_silver_rows(spark, data_dir)).coalesce(1), name, lake.path("gold", name))
    return stored.orderBy(*order)


def gold_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes ``fct_daily_revenue`` (trips, revenue, mean fare per pickup date) and returns it by date."""
    return _gold_job(spark, data_dir, "fct_daily_revenue", revenue.daily_revenue, ["trip_date"])


def gold_hourly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes ``fct_hourly_revenue`` (per hour of day over all days) and returns it by hour."""
    return _gold_job(spark, data_dir, "fct_hourly_revenue", revenue.hourly_revenue, ["pickup_hour"])


def gold_trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes ``fct_trip_summary`` (per trip length, with revenue share) and returns it, revenue first."""
    return _gold_job(spark, data_dir, "fct_trip_summary", revenue.trip_summary,
                     [F.col("total_revenue").desc(), "trip_category"])


def trip_lakehouse_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole lakehouse run; returns one row per table written with its row count."""
    run = lakehouse_pipeline(spark, table_path(data_dir, "taxi_trips_raw"), Lakehouse.in_session(spark))
    return run.tables


def lakehouse_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Builds silver and gold from the raw trips and runs the sixteen declared column checks."""
    lake = Lakehouse.in_session(spark)
    bronze = with_lineage(_raw(spark, data_dir), table_path(data_dir, "taxi_trips_raw"))
    silver = build_silver(lake, bronze)
    return quality_report_of(silver, build_gold(lake, silver))


def trip_rejection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many bronze rows each silver rule rejects."""
    return rejection_summary(_raw(spark, data_dir))


def trip_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the bronze rows that never reach silver, each with all rules it breaks, and returns them."""
    lake = Lakehouse.in_session(spark)
    return publish_table(cleaning.rejected_trips(_raw(spark, data_dir)), QUARANTINE_TABLE, lake.path("silver", QUARANTINE_TABLE))


def trip_not_null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows with a NULL in a declared not-NULL column, once per column."""
    return silver_not_null_violations(_silver_rows(spark, data_dir))


def daily_revenue_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily silver revenue with the cumulative revenue up to each date."""
    return revenue.daily_revenue_running_total(_silver_rows(spark, data_dir))


def refresh_changed_days(spark: SparkSession, batch: DataFrame, lake: Lakehouse) -> DataFrame:
    """Loads one batch of raw trips into day-partitioned silver and refreshes daily gold.

    The batch's rows that pass the silver rules replace silver's rows for exactly
    the pickup dates they contain (dynamic partition overwrite); other dates are
    untouched. Daily gold is recomputed only for those dates, reading only their
    silver partitions. Reapplying a batch gives the same tables. Returns daily gold.
    """
    silver_path = lake.path("silver", "stg_taxi_trips_by_day")
    gold_path = lake.path("gold", "fct_daily_revenue_by_day")
    rows = cleaning.silver_rows(batch).withColumn("trip_date", F.col("pickup_at").cast("date"))
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("trip_date").parquet(silver_path))
    changed = rows.select("trip_date").distinct()
    silver = spark.read.parquet(silver_path)
    fresh = revenue.daily_revenue(silver.join(changed, "trip_date", "left_semi").drop("trip_date"))
    (fresh.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("trip_date").parquet(gold_path))
    gold = spark.read.parquet(gold_path)
    return gold.select("trip_date", "total_trips", "total_revenue", "avg_fare").orderBy("trip_date")


def freshness_report(spark: SparkSession, orders: DataFrame, bronze: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Freshness of the two sources: shop orders by order date (midnight UTC), bronze trips by load time."""
    order_times = orders.select(quality.midnight_utc(F.col("order_date")).alias("loaded_at"))
    trip_times = bronze.select(F.col("_ingested_at").alias("loaded_at"))
    return quality.source_freshness(order_times, "shop_orders", as_of).unionByName(
        quality.source_freshness(trip_times, "taxi_trips_raw", as_of)
    )


def source_freshness_job(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Freshness verdicts of shop orders and stored bronze trips, as of now unless given.

    The age of bronze is that of its last load; it is loaded only if it was never loaded
    from this folder.
    """
    orders = read_table(spark, data_dir, "shop_orders")
    source = table_path(data_dir, "taxi_trips_raw")
    bronze = spark.table(BRONZE_TABLE) if spark.catalog.tableExists(BRONZE_TABLE) else None
    if bronze is None or bronze.where(F.col("_source_file") == source).isEmpty():
        bronze = build_bronze(spark, Lakehouse.in_session(spark), source)
    return freshness_report(spark, orders, bronze, as_of or dt.datetime.now(dt.timezone.utc))


# Reference SQL (DuckDB, tables as views under their names) for the jobs above.

SILVER_ROWS_SQL = """
SELECT pickup_at, dropoff_at, passenger_count, trip_distance, total_amount, tip_amount, tolls_amount,
       date_diff('minute', date_trunc('minute', pickup_at), date_trunc('minute', dropoff_at)) AS trip_duration_minutes,
       CASE WHEN trip_distance < 2 THEN 'short' WHEN trip_distance < 10 THEN 'medium' ELSE 'long' END AS trip_category,
       CAST(hour(pickup_at) AS BIGINT) AS pickup_hour,
       coalesce(hour(pickup_at) BETWEEN 7 AND 9 OR hour(pickup_at) BETWEEN 17 AND 19, false) AS rush_hour
FROM taxi_trips_raw
WHERE passenger_count > 0 AND total_amount > 0 AND trip_distance > 0 AND total_amount < 1000
  AND CAST(pickup_at AS DATE) > DATE '2000-01-01' AND CAST(pickup_at AS DATE) < DATE '2020-01-01'
"""

_EXACT_SUM = "CAST(sum(CAST(total_amount AS DECIMAL(18,6))) AS DOUBLE)"

GOLD_DAILY_REVENUE_SQL = f"""
SELECT CAST(pickup_at AS DATE) AS trip_date, count(*) AS total_trips,
       round({_EXACT_SUM} * 100) / 100 AS total_revenue,
       round({_EXACT_SUM} / count(total_amount) * 100) / 100 AS avg_fare
FROM ({SILVER_ROWS_SQL}) GROUP BY 1 ORDER BY 1
"""

GOLD_HOURLY_REVENUE_SQL = f"""
SELECT pickup_hour, rush_hour, count(*) AS total_trips,
       round({_EXACT_SUM} * 100) / 100 AS total_revenue,
       round({_EXACT_SUM} / count(total_amount) * 100) / 100 AS avg_fare,
       round(avg(trip_distance) * 100) / 100 AS avg_distance
FROM ({SILVER_ROWS_SQL}) GROUP BY 1, 2 ORDER BY 1
"""

GOLD_TRIP_SUMMARY_SQL = f"""
SELECT trip_category, total_trips, round(revenue * 100) / 100 AS total_revenue, avg_fare, avg_distance,
       avg_duration_minutes, round(revenue * 100 / sum(revenue) OVER () * 100) / 100 AS revenue_pct
FROM (SELECT trip_category, count(*) AS total_trips, {_EXACT_SUM} AS revenue,
             round({_EXACT_SUM} / count(total_amount) * 100) / 100 AS avg_fare,
             round(avg(trip_distance) * 100) / 100 AS avg_distance,
             round(avg(trip_duration_minutes) * 100) / 100 AS avg_duration_minutes
      FROM ({SILVER_ROWS_SQL}) GROUP BY 1)
ORDER BY revenue DESC
"""

DAILY_REVENUE_RUNNING_TOTAL_SQL = f"""
SELECT trip_date, round(revenue * 100) / 100 AS total_revenue,
       round(sum(revenue) OVER (ORDER BY trip_date) * 100) / 100 AS running_revenue
FROM (SELECT CAST(pickup_at AS DATE) AS trip_date, {_EXACT_SUM} AS revenue FROM ({SILVER_ROWS_SQL}) GROUP BY 1)
ORDER BY trip_date
"""


BRONZE_COMPLETENESS_PROFILE_SQL = """
SELECT count(*) AS total_rows, count(pickup_at) AS pickup_at_not_null,
       count(total_amount) AS total_amount_not_null, count(passenger_count) AS passenger_count_not_null
FROM taxi_trips_raw
"""

BRONZE_ROW_COUNT_GATE_SQL = """
SELECT count(*) AS row_count, CAST(10000 AS BIGINT) AS min_rows, count(*) >= 10000 AS passed FROM taxi_trips_raw
"""

TRIP_REJECTION_SUMMARY_SQL = """
WITH r AS (
  SELECT count(*) AS total,
    count(*) FILTER (WHERE NOT coalesce(passenger_count > 0, false)) AS passengers_positive,
    count(*) FILTER (WHERE NOT coalesce(total_amount > 0, false)) AS amount_positive,
    count(*) FILTER (WHERE NOT coalesce(trip_distance > 0, false)) AS distance_positive,
    count(*) FILTER (WHERE NOT coalesce(total_amount < 1000, false)) AS amount_below_1000,
    count(*) FILTER (WHERE NOT coalesce(CAST(pickup_at AS DATE) > DATE '2000-01-01', false)) AS pickup_after_2000_01_01,
    count(*) FILTER (WHERE NOT coalesce(CAST(pickup_at AS DATE) < DATE '2020-01-01', false)) AS pickup_before_2020_01_01,
    count(*) FILTER (WHERE NOT coalesce(passenger_count > 0 AND total_amount > 0 AND trip_distance > 0
      AND total_amount < 1000 AND CAST(pickup_at AS DATE) > DATE '2000-01-01'
      AND CAST(pickup_at AS DATE) < DATE '2020-01-01', false)) AS "any"
  FROM taxi_trips_raw)
SELECT rule, rejected_rows, round(rejected_rows * 100.0 / nullif(total, 0) * 100) / 100 AS rejected_pct
FROM r UNPIVOT (rejected_rows FOR rule IN (passengers_positive, amount_positive, distance_positive,
  amount_below_1000, pickup_after_2000_01_01, pickup_before_2020_01_01, "any"))
"""

TRIP_QUARANTINE_SQL = """
SELECT * FROM (
  SELECT *, list_filter([
    CASE WHEN NOT coalesce(passenger_count > 0, false) THEN 'passengers_positive' END,
    CASE WHEN NOT coalesce(total_amount > 0, false) THEN 'amount_positive' END,
    CASE WHEN NOT coalesce(trip_distance > 0, false) THEN 'distance_positive' END,
    CASE WHEN NOT coalesce(total_amount < 1000, false) THEN 'amount_below_1000' END,
    CASE WHEN NOT coalesce(CAST(pickup_at AS DATE) > DATE '2000-01-01', false) THEN 'pickup_after_2000_01_01' END,
    CASE WHEN NOT coalesce(CAST(pickup_at AS DATE) < DATE '2020-01-01', false) THEN 'pickup_before_2020_01_01' END
  ], lambda rule: rule IS NOT NULL) AS failed_rules FROM taxi_trips_raw)
WHERE len(failed_rules) > 0
"""

TRIP_NOT_NULL_VIOLATIONS_SQL = f"""
SELECT 'trip_duration_minutes' AS column_name, pickup_at, dropoff_at, trip_distance, total_amount
FROM ({SILVER_ROWS_SQL}) WHERE trip_duration_minutes IS NULL
"""

_GATE_PASSED = "(SELECT count(*) FROM taxi_trips_raw) >= 10000"

TRIP_LAKEHOUSE_RUN_SQL = f"""
SELECT 'bronze' AS layer, 'taxi_trips_raw' AS table_name, count(*) AS row_count FROM taxi_trips_raw
UNION ALL SELECT 'silver', 'stg_taxi_trips', count(*) FROM ({SILVER_ROWS_SQL}) HAVING {_GATE_PASSED}
UNION ALL SELECT 'gold', 'fct_daily_revenue', count(DISTINCT CAST(pickup_at AS DATE)) FROM ({SILVER_ROWS_SQL})
          HAVING {_GATE_PASSED}
UNION ALL SELECT 'gold', 'fct_hourly_revenue', count(DISTINCT pickup_hour) FROM ({SILVER_ROWS_SQL}) HAVING {_GATE_PASSED}
UNION ALL SELECT 'gold', 'fct_trip_summary', count(DISTINCT trip_category) FROM ({SILVER_ROWS_SQL})
          HAVING {_GATE_PASSED}
"""

LAKEHOUSE_QUALITY_REPORT_SQL = f"""
WITH s AS ({SILVER_ROWS_SQL}), checks AS (
  SELECT 'stg_taxi_trips' AS table_name, 'unique' AS check_name, 'trip_id' AS column_name, 0 AS failures
  UNION ALL SELECT 'stg_taxi_trips', 'not_null', 'trip_id', 0
  UNION ALL SELECT 'stg_taxi_trips', 'not_null', 'passenger_count', count(*) FILTER (WHERE passenger_count IS NULL) FROM s
  UNION ALL SELECT 'stg_taxi_trips', 'not_null', 'total_amount', count(*) FILTER (WHERE total_amount IS NULL) FROM s
  UNION ALL SELECT 'stg_taxi_trips', 'not_null', 'trip_duration_minutes',
                   count(*) FILTER (WHERE trip_duration_minutes IS NULL) FROM s
  UNION ALL SELECT 'stg_taxi_trips', 'not_null', 'trip_category', count(*) FILTER (WHERE trip_category IS NULL) FROM s
  UNION ALL SELECT 'stg_taxi_trips', 'accepted_values', 'trip_category',
                   count(DISTINCT trip_category) FILTER (WHERE trip_category NOT IN ('short', 'medium', 'long')) FROM s
  UNION ALL SELECT 'fct_hourly_revenue', 'unique', 'pickup_hour', 0
  UNION ALL SELECT 'fct_hourly_revenue', 'not_null', 'pickup_hour', 0
  UNION ALL SELECT 'fct_hourly_revenue', 'not_null', 'total_trips', 0
  UNION ALL SELECT 'fct_hourly_revenue', 'not_null', 'total_revenue', 0
  UNION ALL SELECT 'fct_trip_summary', 'unique', 'trip_category', 0
  UNION ALL SELECT 'fct_trip_summary', 'not_null', 'trip_category', 0
  UNION ALL SELECT 'fct_trip_summary', 'accepted_values', 'trip_category', 0
  UNION ALL SELECT 'fct_daily_revenue', 'unique', 'trip_date', 0
  UNION ALL SELECT 'fct_daily_revenue', 'not_null', 'trip_date', 0)
SELECT table_name, check_name, column_name, CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM checks
"""
