"""Trip reports over a data folder holding ``taxi_trips_raw`` and ``taxi_zones``.

"Valid trips" are raw rows passing the silver rules, with repeats kept. Each
function takes ``(spark, data_dir)`` and returns a ``DataFrame``.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import cleaning, fleet, models, quality, revenue, sketches
from tidewater.operators.lookup import lookup_join
from tidewater.session import work_dir
from tidewater.sources.files import read_table
from tidewater.sources.schemas import RAW_TRIP_COLUMNS

BUSIEST_ZONE = 137
FORECAST_FROM = dt.date(2019, 4, 24)
#: Raw records that a task groups at a time.
GROUPED_ROWS = 500_000


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "taxi_trips_raw")


def _zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "taxi_zones")


def _valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.valid_trips(_raw(spark, data_dir))


def zone_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid trips and revenue per pickup date and zone, with zone names."""
    return revenue.zone_daily_revenue(_valid(spark, data_dir), _zones(spark, data_dir))


def borough_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid trips, revenue and mean fare per pickup borough and hour."""
    return revenue.borough_hourly_demand(_valid(spark, data_dir), _zones(spark, data_dir))


def top_fares_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most expensive valid trips of each pickup zone."""
    return revenue.top_fares_per_zone(_valid(spark, data_dir), 3)


def tip_share_by_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tips as a share of revenue per payment type."""
    return revenue.tip_share_by_payment_type(_valid(spark, data_dir))


def zone_pair_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty busiest pickup-to-dropoff zone pairs."""
    return revenue.zone_pair_flows(_valid(spark, data_dir), 20)


def trip_duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver trips per five-minute duration band."""
    return revenue.trip_duration_histogram(cleaning.silver_rows(_raw(spark, data_dir)))


def trips_by_passenger_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips and mean total amount per passenger count."""
    return revenue.trips_by_passenger_count(_raw(spark, data_dir))


def trips_by_pickup_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips per pickup year and month, with how many pass silver."""
    return revenue.trips_by_pickup_month(_raw(spark, data_dir))


def fare_quantiles_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate fare quartiles and 95th percentile per trip category."""
    return sketches.fare_quantiles_by_category(cleaning.silver_rows(_raw(spark, data_dir)))


def approx_top_pickup_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup zones with at least one percent of all raw trips."""
    return sketches.top_pickup_zones(_raw(spark, data_dir), 1.0)


def sampled_fare_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated daily trips and mean fare from a ten percent sample of raw trips."""
    return sketches.sampled_fare_profile(_raw(spark, data_dir), 0.1)


def fare_outlier_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver trips more than five median absolute deviations from their category median."""
    return sketches.fare_outlier_flags(cleaning.silver_rows(_raw(spark, data_dir)))


def fare_estimate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fare model trained on valid trips; returns the held-out trips with predictions."""
    return models.fare_estimate_model(_valid(spark, data_dir))


def zone_demand_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup zones clustered into demand tiers by their hourly trip profiles."""
    return models.zone_demand_clusters(_valid(spark, data_dir), _zones(spark, data_dir))


def trips_in_zone(spark: SparkSession, data_dir: str, zone_id: int = BUSIEST_ZONE) -> DataFrame:
    """All raw trips picked up in one zone (the filter reaches the Parquet scan)."""
    return cleaning.filter_equal(_raw(spark, data_dir), "pickup_zone_id", zone_id)


def duplicate_trip_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records occurring more than once, with their number of copies.

    Nearly every record is a group of its own, so the number of tasks grows with the table:
    a task then holds about ``GROUPED_ROWS`` records, however large the table is.
    """
    raw = _raw(spark, data_dir)
    tasks = raw.count() // GROUPED_ROWS + 1
    # Copies agree in these columns too, so they meet without another shuffle.
    dealt = raw.repartition(tasks, "pickup_at", "dropoff_at", "pickup_zone_id", "dropoff_zone_id")
    return dealt.groupBy(*RAW_TRIP_COLUMNS).agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1)


def trip_null_range_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts of passengers and total amount, and the total amount's range."""
    return quality.null_range_profile(_raw(spark, data_dir))


def high_value_trip_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips costing more than 20 with at least one passenger."""
    return cleaning.high_value_trips(_raw(spark, data_dir), 20).agg(F.count(F.lit(1)).alias("high_value_trips"))


def trips_with_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw trip with its pickup zone's name and demand tier."""
    zones = _zones(spark, data_dir).select(F.col("zone_id").alias("pickup_zone_id"), "zone_name", "demand_tier")
    return lookup_join(_raw(spark, data_dir), zones, "pickup_zone_id").select(
        *RAW_TRIP_COLUMNS, "zone_name", "demand_tier"
    )


def trip_speed_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver trips with no positive duration or an average speed above 100 mph."""
    return quality.trip_speed_outliers(cleaning.silver_rows(_raw(spark, data_dir)))


def scaled_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips with total_amount doubled."""
    return cleaning.scale_column(_raw(spark, data_dir), "total_amount", 2)


def peak_trips_in_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most valid trips under way at once per date and pickup borough."""
    return fleet.peak_trips_in_progress(_valid(spark, data_dir), _zones(spark, data_dir))


def zone_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast and actual pickups per zone and hour of the last week of April 2019; logs the errors."""
    path = work_dir(spark, "forecasts", fresh=True)
    fleet.zone_demand_forecast(_valid(spark, data_dir), _zones(spark, data_dir), FORECAST_FROM).write.parquet(path)
    forecast = spark.read.parquet(path)
    logging.getLogger(__name__).info("zone demand forecast: %s", fleet.forecast_errors(forecast).first())
    return forecast.drop("week_before")


# Reference SQL (DuckDB, tables as views under their names) for the reports above.

VALID_TRIPS_SQL = """
SELECT * FROM taxi_trips_raw
WHERE passenger_count > 0 AND total_amount > 0 AND trip_distance > 0 AND total_amount < 1000
  AND CAST(pickup_at AS DATE) > DATE '2000-01-01' AND CAST(pickup_at AS DATE) < DATE '2020-01-01'
"""

SILVER_DURATION_SQL = f"""
SELECT *, date_diff('minute', date_trunc('minute', pickup_at), date_trunc('minute', dropoff_at)) AS trip_duration_minutes,
       CASE WHEN trip_distance < 2 THEN 'short' WHEN trip_distance < 10 THEN 'medium' ELSE 'long' END AS trip_category
FROM ({VALID_TRIPS_SQL})
"""

ZONE_DAILY_REVENUE_SQL = f"""
SELECT CAST(t.pickup_at AS DATE) AS trip_date, t.pickup_zone_id, z.zone_name, z.borough,
       count(*) AS total_trips,
       round(CAST(sum(CAST(t.total_amount AS DECIMAL(18,6))) AS DOUBLE) * 100) / 100 AS total_revenue
FROM ({VALID_TRIPS_SQL}) t LEFT JOIN taxi_zones z ON z.zone_id = t.pickup_zone_id
GROUP BY 1, 2, 3, 4
"""

BOROUGH_HOURLY_DEMAND_SQL = f"""
SELECT z.borough, CAST(hour(t.pickup_at) AS BIGINT) AS pickup_hour, count(*) AS total_trips,
       round(CAST(sum(CAST(t.total_amount AS DECIMAL(18,6))) AS DOUBLE) * 100) / 100 AS total_revenue,
       round(CAST(sum(CAST(t.total_amount AS DECIMAL(18,6))) AS DOUBLE) / count(*) * 100) / 100 AS avg_fare
FROM ({VALID_TRIPS_SQL}) t LEFT JOIN taxi_zones z ON z.zone_id = t.pickup_zone_id
GROUP BY 1, 2
"""

TOP_FARES_PER_ZONE_SQL = f"""
SELECT pickup_zone_id, CAST(rank AS INTEGER) AS rank, pickup_at, trip_distance, total_amount FROM (
  SELECT *, row_number() OVER (PARTITION BY pickup_zone_id
                               ORDER BY total_amount DESC, pickup_at, trip_distance) AS rank
  FROM ({VALID_TRIPS_SQL})) WHERE rank <= 3
"""

TIP_SHARE_BY_PAYMENT_TYPE_SQL = f"""
SELECT payment_type, count(*) AS total_trips, count(*) FILTER (WHERE tip_amount > 0) AS tipped_trips,
       round(CAST(sum(CAST(tip_amount AS DECIMAL(18,6))) AS DOUBLE) * 100) / 100 AS total_tips,
       round(CAST(sum(CAST(tip_amount AS DECIMAL(18,6))) AS DOUBLE) * 100
             / CAST(sum(CAST(total_amount AS DECIMAL(18,6))) AS DOUBLE) * 100) / 100 AS tip_pct
FROM ({VALID_TRIPS_SQL}) GROUP BY payment_type
"""

ZONE_PAIR_FLOWS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY trips DESC, pickup_zone_id, dropoff_zone_id) AS INTEGER) AS rank,
       pickup_zone_id, dropoff_zone_id, trips, avg_fare FROM (
  SELECT pickup_zone_id, dropoff_zone_id, count(*) AS trips,
         round(CAST(sum(CAST(total_amount AS DECIMAL(18,6))) AS DOUBLE) / count(*) * 100) / 100 AS avg_fare
  FROM ({VALID_TRIPS_SQL}) GROUP BY 1, 2)
ORDER BY rank LIMIT 20
"""

TRIP_DURATION_HISTOGRAM_SQL = f"""
SELECT CASE WHEN d IS NULL THEN 'unknown' WHEN d < 0 THEN 'negative' WHEN d >= 60 THEN '60+'
            ELSE CAST(floor(d / 5) * 5 AS INTEGER) || '-' || CAST(floor(d / 5) * 5 + 4 AS INTEGER) END AS band,
       CAST(CASE WHEN d IS NULL THEN NULL WHEN d < 0 THEN -1 WHEN d >= 60 THEN 60 ELSE floor(d / 5) * 5 END AS INTEGER)
         AS band_start,
       count(*) AS trips
FROM (SELECT trip_duration_minutes AS d FROM ({SILVER_DURATION_SQL})) GROUP BY 1, 2
"""

TRIPS_BY_PASSENGER_COUNT_SQL = """
SELECT passenger_count, count(*) AS trips, avg(total_amount) AS avg_total_amount
FROM taxi_trips_raw GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

APPROX_TOP_PICKUP_ZONES_SQL = """
SELECT pickup_zone_id, est_trips, est_trips * 100.0 / sum(est_trips) OVER () AS share_pct
FROM (SELECT pickup_zone_id, count(*) AS est_trips FROM taxi_trips_raw GROUP BY 1)
QUALIFY est_trips * 100.0 / sum(est_trips) OVER () >= 1.0
"""

FARE_OUTLIER_FLAGS_SQL = f"""
WITH s AS ({SILVER_DURATION_SQL}),
med AS (SELECT trip_category, quantile_cont(total_amount, 0.5) AS median FROM s GROUP BY 1),
mad AS (SELECT s.trip_category, quantile_cont(abs(s.total_amount - med.median), 0.5) AS mad
        FROM s JOIN med USING (trip_category) GROUP BY 1)
SELECT s.pickup_at, s.trip_distance, s.total_amount, s.trip_category, med.median, mad.mad,
       (s.total_amount - med.median) / mad.mad AS deviation
FROM s JOIN med USING (trip_category) JOIN mad USING (trip_category)
WHERE mad.mad > 0 AND abs(s.total_amount - med.median) > 5 * mad.mad
"""

TRIPS_IN_ZONE_SQL = "SELECT * FROM taxi_trips_raw WHERE pickup_zone_id = 137"

TRIPS_BY_PICKUP_MONTH_SQL = f"""
SELECT CAST(year(pickup_at) AS INTEGER) AS pickup_year, CAST(month(pickup_at) AS INTEGER) AS pickup_month,
       count(*) AS trips,
       count(*) FILTER (WHERE coalesce(passenger_count > 0 AND total_amount > 0 AND trip_distance > 0
                        AND total_amount < 1000 AND CAST(pickup_at AS DATE) > DATE '2000-01-01'
                        AND CAST(pickup_at AS DATE) < DATE '2020-01-01', false)) AS passes_silver
FROM taxi_trips_raw GROUP BY 1, 2 ORDER BY 1, 2
"""

DUPLICATE_TRIP_ROWS_SQL = """
SELECT *, count(*) AS copies FROM taxi_trips_raw GROUP BY ALL HAVING count(*) > 1
"""

TRIP_NULL_RANGE_PROFILE_SQL = """
SELECT count(*) FILTER (WHERE passenger_count IS NULL) AS passenger_count_nulls,
       count(*) FILTER (WHERE total_amount IS NULL) AS total_amount_nulls,
       min(total_amount) AS min_total_amount, max(total_amount) AS max_total_amount
FROM taxi_trips_raw
"""

HIGH_VALUE_TRIP_COUNT_SQL = """
SELECT count(*) AS high_value_trips FROM taxi_trips_raw WHERE total_amount > 20 AND passenger_count > 0
"""

TRIPS_WITH_ZONES_SQL = """
SELECT t.*, z.zone_name, z.demand_tier FROM taxi_trips_raw t LEFT JOIN taxi_zones z ON z.zone_id = t.pickup_zone_id
"""

SCALED_AMOUNTS_SQL = """
SELECT * REPLACE (total_amount * 2 AS total_amount) FROM taxi_trips_raw
"""

TRIP_SPEED_OUTLIERS_SQL = f"""
SELECT pickup_at, dropoff_at, trip_distance, total_amount, secs AS duration_seconds,
       CASE WHEN secs > 0 THEN trip_distance / (secs / 3600) END AS mph,
       CASE WHEN secs <= 0 THEN 'no_duration' ELSE 'too_fast' END AS reason
FROM (SELECT *, CAST(epoch_us(dropoff_at) - epoch_us(pickup_at) AS DOUBLE) / 1000000 AS secs
      FROM ({VALID_TRIPS_SQL}) WHERE dropoff_at IS NOT NULL)
WHERE secs <= 0 OR trip_distance / (secs / 3600) > 100
"""

PEAK_TRIPS_IN_PROGRESS_SQL = f"""
WITH t AS (SELECT DISTINCT * FROM ({VALID_TRIPS_SQL}) WHERE dropoff_at > pickup_at),
d AS (SELECT z.borough, t.pickup_at, t.dropoff_at, unnest(generate_series(
        date_trunc('day', t.pickup_at)::TIMESTAMP, t.dropoff_at - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS day
      FROM t LEFT JOIN taxi_zones z ON z.zone_id = t.pickup_zone_id),
moments AS (SELECT DISTINCT borough, day, greatest(pickup_at, day) AS moment FROM d),
n AS (SELECT m.day, m.borough, m.moment, count(*) AS trips FROM moments m JOIN d
      ON d.day = m.day AND d.borough IS NOT DISTINCT FROM m.borough AND d.pickup_at <= m.moment AND m.moment < d.dropoff_at GROUP BY ALL)
SELECT day::DATE AS service_date, borough, trips AS peak_trips, moment AS peak_at FROM n
QUALIFY row_number() OVER (PARTITION BY day, borough ORDER BY trips DESC, moment) = 1
"""
