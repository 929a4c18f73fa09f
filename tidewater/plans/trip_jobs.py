"""The two batch trip jobs and the reports read from their output.

* The transform job keeps positive-value trips, adds rounded amount, category, hour
  and rush-hour flag, and writes the cleaned trips folder.
* The category job profiles raw trips, cleans and deduplicates them, and writes
  per-category averages as a single file.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidewater.operators import cleaning, quality, revenue
from tidewater.session import work_dir
from tidewater.sources.files import read_table, write_parquet, write_single_file
from tidewater.sources.schemas import RAW_TRIPS

log = logging.getLogger(__name__)

ENRICHED = T.StructType(RAW_TRIPS.fields + [
    T.StructField("amount_rounded", T.DoubleType()),
    T.StructField("trip_category", T.StringType()),
    T.StructField("pickup_hour", T.IntegerType()),
    T.StructField("is_rush_hour", T.BooleanType()),
])


def transform_trips(spark: SparkSession, raw: DataFrame, out_path: str) -> DataFrame:
    """Writes the enriched positive-value trips to ``out_path`` (replacing it) and returns them as stored.

    The per-category counts and rush-hour mean fares of the stored rows are logged
    (at most three and two rows).
    """
    write_parquet(cleaning.enriched_trips(raw), out_path)
    stored = spark.read.schema(ENRICHED).parquet(out_path)
    log.info("cleaned trips per category: %s",
             {r["trip_category"]: r["count"] for r in revenue.category_counts(stored).collect()})
    log.info("mean fare by rush hour: %s",
             {r["is_rush_hour"]: r["avg_fare"] for r in revenue.rush_hour_fares(stored).collect()})
    return stored


def categorize_trips(raw: DataFrame, out_path: str) -> tuple[DataFrame, DataFrame]:
    """Profile, clean, deduplicate and average per category; writes one file.

    Returns (profile, averages as stored). The profile is computed before cleaning
    and only reports.
    """
    profile = quality.null_range_profile(raw)
    log.info("raw trip profile: %s", profile.first().asDict())
    averages = revenue.category_averages(cleaning.category_trips(raw))
    write_single_file(averages, out_path)
    return profile, raw.sparkSession.read.parquet(out_path)


def _transformed(spark: SparkSession, data_dir: str) -> DataFrame:
    return transform_trips(spark, read_table(spark, data_dir, "taxi_trips_raw"), work_dir(spark, "trips", "cleaned", fresh=True))


def trip_transform_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs the transform job and returns the cleaned trips as written."""
    return _transformed(spark, data_dir)


def trip_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned trips per distance category."""
    return revenue.category_counts(cleaning.enriched_trips(read_table(spark, data_dir, "taxi_trips_raw")))


def rush_hour_avg_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean fare of cleaned trips inside and outside rush hours."""
    return revenue.rush_hour_fares(cleaning.enriched_trips(read_table(spark, data_dir, "taxi_trips_raw")))


def category_rush_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and mean fare per category and rush-hour flag, read from the stored cleaned trips."""
    return revenue.category_rush_summary(_transformed(spark, data_dir))


def trip_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs the category job and returns the single-file per-category averages."""
    raw = read_table(spark, data_dir, "taxi_trips_raw")
    _profile, averages = categorize_trips(raw, work_dir(spark, "trips", "category_averages"))
    return averages


def fare_rank_within_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct cleaned trip ranked by total amount within its category."""
    kept = cleaning.category_trips(read_table(spark, data_dir, "taxi_trips_raw"))
    return revenue.rank_fares(kept)


# Reference SQL (DuckDB, tables as views under their names) for the jobs above.

ENRICHED_TRIPS_SQL = """
SELECT *, CAST(round(CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS amount_rounded,
       CASE WHEN trip_distance < 2 THEN 'short' WHEN trip_distance < 10 THEN 'medium' ELSE 'long' END AS trip_category,
       CAST(hour(pickup_at) AS INTEGER) AS pickup_hour,
       coalesce(hour(pickup_at) BETWEEN 7 AND 9 OR hour(pickup_at) BETWEEN 17 AND 19, false) AS is_rush_hour
FROM taxi_trips_raw WHERE passenger_count > 0 AND total_amount > 0 AND trip_distance > 0
"""

TRIP_TRANSFORM_JOB_SQL = ENRICHED_TRIPS_SQL

TRIP_CATEGORY_COUNTS_SQL = f"""
SELECT trip_category, count(*) AS count FROM ({ENRICHED_TRIPS_SQL}) GROUP BY 1 ORDER BY 1
"""

RUSH_HOUR_AVG_FARES_SQL = f"""
SELECT is_rush_hour, avg(total_amount) AS avg_fare FROM ({ENRICHED_TRIPS_SQL}) GROUP BY 1
"""

CATEGORY_RUSH_SUMMARY_SQL = f"""
SELECT trip_category, is_rush_hour, count(*) AS total_trips, avg(total_amount) AS avg_fare
FROM ({ENRICHED_TRIPS_SQL}) GROUP BY 1, 2 ORDER BY 1, 2
"""

TRIP_CATEGORY_JOB_SQL = """
SELECT CASE WHEN trip_distance < 2 THEN 'short' WHEN trip_distance < 10 THEN 'medium' ELSE 'long' END AS trip_category,
       count(*) AS total_trips, avg(total_amount) AS avg_fare, avg(trip_distance) AS avg_distance
FROM (SELECT DISTINCT * FROM taxi_trips_raw WHERE passenger_count > 0 AND total_amount > 0 AND trip_distance > 0)
GROUP BY 1
"""
