"""Revenue and trip reports over cleaned trips.

Each report is one ``groupBy`` with partial (map-side) aggregation, so the shuffle
carries one row per group and task whatever the skew of the key. Money sums over
silver rows (0 < total < 1000) are taken in decimal, so results do not depend on the
order in which tasks add them; rounding is half away from zero on the unrounded sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.money import exact_avg, exact_sum, round_half_away, share_pct
from tidewater.functions.trips import pickup_hour, trip_date
from tidewater.operators.numbering import top_k_per_group
from tidewater.operators.lookup import lookup_join


def gold_rollup(silver: DataFrame) -> DataFrame:
    """One pass over silver: trips and decomposable sums per (date, hour, rush flag, category).

    It has at most days x 24 x 3 rows, whatever the number of trips, and every gold
    table rolls up from it: money is summed exactly in decimal, distance and duration
    as sums with their non-NULL counts, so the means are recomposed exactly as a direct
    aggregate would compute them.
    """
    return silver.groupBy(
        trip_date("pickup_at").alias("trip_date"), "pickup_hour", "rush_hour", "trip_category"
    ).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.col("total_amount").cast("decimal(18,6)")).alias("_rev"),
        F.count("total_amount").alias("_rev_n"),
        F.sum("trip_distance").alias("_dist"),
        F.count("trip_distance").alias("_dist_n"),
        F.sum("trip_duration_minutes").alias("_dur"),
        F.count("trip_duration_minutes").alias("_dur_n"),
    )


def _rolled(rollup: DataFrame, *keys: str) -> DataFrame:
    return rollup.groupBy(*keys).agg(
        F.sum("_n").alias("total_trips"),
        F.sum("_rev").cast("double").alias("_revenue"),
        F.sum("_rev_n").alias("_rev_n"),
        F.sum("_dist").alias("_dist"),
        F.sum("_dist_n").alias("_dist_n"),
        F.sum("_dur").alias("_dur"),
        F.sum("_dur_n").alias("_dur_n"),
    )


def _mean(total: str, count: str) -> Column:
    return F.try_divide(F.col(total).cast("double"), F.col(count))


def daily_from_rollup(rollup: DataFrame) -> DataFrame:
    """fct_daily_revenue from :func:`gold_rollup`."""
    return _rolled(rollup, "trip_date").select(
        "trip_date", "total_trips",
        round_half_away("_revenue").alias("total_revenue"),
        round_half_away(_mean("_revenue", "_rev_n")).alias("avg_fare"),
    ).orderBy(F.col("trip_date").asc_nulls_last())


def hourly_from_rollup(rollup: DataFrame) -> DataFrame:
    """fct_hourly_revenue from :func:`gold_rollup`."""
    return _rolled(rollup, "pickup_hour", "rush_hour").select(
        F.col("pickup_hour").cast("bigint").alias("pickup_hour"), "rush_hour", "total_trips",
        round_half_away("_revenue").alias("total_revenue"),
        round_half_away(_mean("_revenue", "_rev_n")).alias("avg_fare"),
        round_half_away(_mean("_dist", "_dist_n")).alias("avg_distance"),
    ).orderBy(F.col("pickup_hour").asc_nulls_last())


def summary_from_rollup(rollup: DataFrame) -> DataFrame:
    """fct_trip_summary from :func:`gold_rollup`; the revenue share is a window over three rows."""
    grouped = _rolled(rollup, "trip_category")
    whole = F.sum("_revenue").over(Window.partitionBy())
    return (
        grouped.select(
            "trip_category", "total_trips",
            round_half_away("_revenue").alias("total_revenue"),
            round_half_away(_mean("_revenue", "_rev_n")).alias("avg_fare"),
            round_half_away(_mean("_dist", "_dist_n")).alias("avg_distance"),
            round_half_away(_mean("_dur", "_dur_n")).alias("avg_duration_minutes"),
            round_half_away(share_pct(F.col("_revenue"), whole)).alias("revenue_pct"),
            F.col("_revenue"),
        )
        .orderBy(F.col("_revenue").desc(), "trip_category")
        .drop("_revenue")
    )


def daily_revenue(silver: DataFrame) -> DataFrame:
    """Per pickup date: total_trips, total_revenue, avg_fare (2 places); ordered by date."""
    return daily_from_rollup(gold_rollup(silver))


def hourly_revenue(silver: DataFrame) -> DataFrame:
    """Per (pickup_hour, rush_hour) across all days: trips, revenue, avg fare and distance."""
    return hourly_from_rollup(gold_rollup(silver))


def trip_summary(silver: DataFrame) -> DataFrame:
    """Per trip_category: trips, revenue, averages and share of all revenue; revenue descending."""
    return summary_from_rollup(gold_rollup(silver))


def daily_revenue_running_total(silver: DataFrame) -> DataFrame:
    """Daily revenue with the running total up to each date (window over daily rows only)."""
    daily = silver.groupBy(trip_date("pickup_at").alias("trip_date")).agg(
        exact_sum("total_amount").alias("_revenue")
    )
    upto = Window.orderBy("trip_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select(
        "trip_date",
        round_half_away("_revenue").alias("total_revenue"),
        round_half_away(F.sum("_revenue").over(upto)).alias("running_revenue"),
    ).orderBy("trip_date")


def zone_daily_revenue(valid: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and revenue per (pickup date, pickup zone), with zone name and borough.

    Aggregates first, then joins the lookup to the aggregated rows.
    """
    grouped = valid.groupBy(trip_date("pickup_at").alias("trip_date"), "pickup_zone_id").agg(
        F.count(F.lit(1)).alias("total_trips"), exact_sum("total_amount").alias("_revenue")
    )
    named = lookup_join(grouped, zones.select(F.col("zone_id").alias("pickup_zone_id"), "zone_name", "borough"),
                        "pickup_zone_id")
    return named.select(
        "trip_date", "pickup_zone_id", "zone_name", "borough", "total_trips",
        round_half_away("_revenue").alias("total_revenue"),
    )


def borough_hourly_demand(valid: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips, revenue and average fare per (pickup borough, hour).

    Trips are first reduced to (zone, hour) groups, the zone lookup is joined to
    those, and the groups are then rolled up to boroughs.
    """
    by_zone = valid.groupBy("pickup_zone_id", pickup_hour("pickup_at").alias("pickup_hour")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.col("total_amount").cast("decimal(18,6)")).alias("_rev"),
    )
    named = lookup_join(by_zone, zones.select(F.col("zone_id").alias("pickup_zone_id"), "borough"),
                        "pickup_zone_id")
    return named.groupBy("borough", "pickup_hour").agg(
        F.sum("_n").alias("total_trips"), F.sum("_rev").alias("_revenue")
    ).select(
        "borough", F.col("pickup_hour").cast("bigint").alias("pickup_hour"), "total_trips",
        round_half_away(F.col("_revenue").cast("double")).alias("total_revenue"),
        round_half_away(F.col("_revenue").cast("double") / F.col("total_trips")).alias("avg_fare"),
    )


def top_fares_per_zone(valid: DataFrame, k: int = 3) -> DataFrame:
    """The k most expensive trips of each pickup zone (ties: earlier pickup, shorter distance)."""
    order = [F.col("total_amount").desc(), F.col("pickup_at").asc(), F.col("trip_distance").asc()]
    ranked = top_k_per_group(valid, ["pickup_zone_id"], order, k)
    return ranked.select("pickup_zone_id", F.col("rank").cast("int"), "pickup_at", "trip_distance", "total_amount")


def tip_share_by_payment_type(valid: DataFrame) -> DataFrame:
    """Per payment type: trips, tipped trips, total tips and tips as a share of revenue."""
    grouped = valid.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("total_trips"),
        F.count_if(F.col("tip_amount") > 0).alias("tipped_trips"),
        F.sum(F.col("tip_amount").cast("decimal(18,6)")).alias("_tips"),
        F.sum(F.col("total_amount").cast("decimal(18,6)")).alias("_revenue"),
    )
    return grouped.select(
        "payment_type", "total_trips", "tipped_trips",
        round_half_away(F.col("_tips").cast("double")).alias("total_tips"),
        round_half_away(share_pct(F.col("_tips"), F.col("_revenue"))).alias("tip_pct"),
    )


def zone_pair_flows(valid: DataFrame, k: int = 20) -> DataFrame:
    """The k busiest (pickup zone, dropoff zone) pairs with average fare, ranked 1..k.

    ``orderBy(...).limit(k)`` plans as a per-task top-k followed by one merge.
    """
    pairs = valid.groupBy("pickup_zone_id", "dropoff_zone_id").agg(
        F.count(F.lit(1)).alias("trips"), exact_avg("total_amount").alias("_avg")
    )
    top = pairs.orderBy(F.col("trips").desc(), F.col("pickup_zone_id").asc(), F.col("dropoff_zone_id").asc()).limit(k)
    w = Window.orderBy(F.col("trips").desc(), F.col("pickup_zone_id").asc(), F.col("dropoff_zone_id").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "pickup_zone_id", "dropoff_zone_id", "trips",
        round_half_away("_avg").alias("avg_fare"),
    ).orderBy("rank")


# Five-minute duration bands from 0 to 59; 60 and more share one band.
BAND_WIDTH = 5
BAND_OPEN_FROM = 60


def trip_duration_histogram(silver: DataFrame) -> DataFrame:
    """Trips per five-minute duration band, plus 'negative', '60+' and 'unknown' bands."""
    d = F.col("trip_duration_minutes")
    start = (F.floor(d / BAND_WIDTH) * BAND_WIDTH).cast("int")
    band = (
        F.when(d.isNull(), F.lit("unknown"))
        .when(d < 0, F.lit("negative"))
        .when(d >= BAND_OPEN_FROM, F.lit(f"{BAND_OPEN_FROM}+"))
        .otherwise(F.concat(start.cast("string"), F.lit("-"), (start + BAND_WIDTH - 1).cast("string")))
    )
    band_start = (
        F.when(d.isNull(), F.lit(None).cast("int"))
        .when(d < 0, F.lit(-1))
        .when(d >= BAND_OPEN_FROM, F.lit(BAND_OPEN_FROM))
        .otherwise(start)
    )
    return silver.groupBy(band.alias("band"), band_start.alias("band_start")).agg(
        F.count(F.lit(1)).alias("trips")
    ).orderBy(F.col("band_start").asc_nulls_last())


def trips_by_passenger_count(raw: DataFrame) -> DataFrame:
    """Raw trips and mean total amount per passenger count; NULL first."""
    return raw.groupBy("passenger_count").agg(
        F.count(F.lit(1)).alias("trips"), F.avg("total_amount").alias("avg_total_amount")
    ).orderBy(F.col("passenger_count").asc_nulls_first())


def trips_by_pickup_month(raw: DataFrame) -> DataFrame:
    """Raw trips per pickup year and month, with how many pass the silver rules."""
    from tidewater.operators.cleaning import silver_rule

    return raw.groupBy(
        F.year("pickup_at").alias("pickup_year"), F.month("pickup_at").alias("pickup_month")
    ).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(F.coalesce(silver_rule(), F.lit(False))).alias("passes_silver"),
    ).orderBy("pickup_year", "pickup_month")


def category_counts(trips: DataFrame) -> DataFrame:
    """Trips per trip_category, ordered by category."""
    return trips.groupBy("trip_category").agg(F.count(F.lit(1)).alias("count")).orderBy("trip_category")


def rush_hour_fares(trips: DataFrame) -> DataFrame:
    """Unrounded mean total amount inside and outside rush hours."""
    return trips.groupBy("is_rush_hour").agg(F.avg("total_amount").alias("avg_fare"))


def category_rush_summary(trips: DataFrame) -> DataFrame:
    """Trips and unrounded mean fare per (trip_category, is_rush_hour), sorted by both."""
    return trips.groupBy("trip_category", "is_rush_hour").agg(
        F.count(F.lit(1)).alias("total_trips"), F.avg("total_amount").alias("avg_fare")
    ).orderBy("trip_category", "is_rush_hour")


def category_averages(trips: DataFrame) -> DataFrame:
    """Trips, unrounded mean fare and mean distance per trip_category."""
    return trips.groupBy("trip_category").agg(
        F.count(F.lit(1)).alias("total_trips"),
        F.avg("total_amount").alias("avg_fare"),
        F.avg("trip_distance").alias("avg_distance"),
    )


def rank_fares(trips: DataFrame) -> DataFrame:
    """``fare_rank`` 1..n within each trip_category by total amount, highest first.

    Uses a range-partitioned ranking, so a category is not held by a single task. Rows
    with equal amounts may take their ranks in any order; a hash of the whole row
    breaks such ties so that many equal amounts still spread over several tasks.
    """
    from tidewater.operators.numbering import rank_within

    tie = F.xxhash64(*[F.col(c) for c in trips.columns])
    return rank_within(trips, ["trip_category"], [F.col("total_amount").desc(), tie], name="fare_rank")
